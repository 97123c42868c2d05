"""Price alerts over made-up quotes that arrive in batches and out of order."""

import os

from flowpanel.streaming.price_alerts import PriceAlertStream, rises
from tests_support import quote_rows


def _alerts(stream):
    return {(r.denomination_amount, r.year, r.quarter): (r.previous_cost_pct, r.cost_pct, r.rise) for r in stream.alerts().collect()}


def test_late_quotes_add_change_and_withdraw_alerts(spark, scratch):
    arriving = os.path.join(scratch, "arriving")
    folder = os.path.join(scratch, "alerts")
    lines = iter(range(1000))

    def arrive(*quotes):
        """Files the quotes, given as (period, cost), and reads them with a restarted stream."""
        rows = [{"line_no": next(lines), "period": p, "cost": c} for p, c in quotes]
        quote_rows(spark, rows).coalesce(1).write.mode("append").parquet(arriving)
        stream = PriceAlertStream(spark, folder)
        stream.run(spark.readStream.schema(quote_rows(spark, rows).schema).parquet(arriving))
        return _alerts(stream)

    assert arrive(("2014_1Q", 5.0), ("2015_1Q", 8.0), ("2015_3Q", 10.0)) == {(200.0, 2015, 1): (5.0, 8.0, 3.0)}
    # A late quote gives the rise of early 2015 a nearer cost to be compared with, and withdraws the alert.
    assert arrive(("2014_3Q", 7.0)) == {}
    # A second quote of a quarter moves its mean.
    assert arrive(("2015_3Q", 12.0)) == {(200.0, 2015, 3): (8.0, 11.0, 3.0)}
    # Nothing new arrives: no quote counts twice.
    stream = PriceAlertStream(spark, folder)
    stream.run(spark.readStream.schema(spark.read.parquet(arriving).schema).parquet(arriving))
    assert _alerts(stream) == {(200.0, 2015, 3): (8.0, 11.0, 3.0)}


def test_only_near_quarters_and_clear_rises_count(spark):
    costs = [("a", 2014, 1, 5.0), ("a", 2015, 2, 9.0), ("b", 2014, 1, 5.0), ("b", 2014, 2, 7.0), (None, 2014, 1, 1.0),
             (None, 2014, 4, 3.5)]
    table = spark.createDataFrame(
        [("S", "R", f, None, y, q, c) for f, y, q, c in costs],
        "sender_code string, receiver_code string, firm_name string, denomination_amount double, "
        "year int, quarter int, cost_pct double",
    )
    assert [(r.firm_name, r.quarter) for r in rises(table).collect()] == [(None, 4)]
    assert {r.firm_name for r in rises(table, quarters_back=5).collect()} == {None, "a"}
    assert {r.firm_name for r in rises(table, least_rise=1.5).collect()} == {None, "b"}


def test_costs_of_all_batches_are_shuffled_once(spark, scratch):
    arriving = os.path.join(scratch, "arriving")
    nowhere = {"source_code": None}
    stream = PriceAlertStream(spark, os.path.join(scratch, "alerts"))
    for batch in (
        [{"line_no": 1, "period": "2014_1Q", "cost": 5.0, **nowhere}, {"line_no": 2, "period": "2014_2Q", "cost": 9.0}],
        [{"line_no": i, "period": p, "cost": c, **nowhere} for i, p, c in ((3, "2014_1Q", 7.0), (4, "2014_4Q", 9.0))],
    ):
        quote_rows(spark, batch).coalesce(1).write.mode("append").parquet(arriving)
        stream.run(spark.readStream.schema(quote_rows(spark, batch).schema).parquet(arriving))
    alerts = stream.alerts()
    assert [(r.sender_code, r.quarter, r.previous_cost_pct, r.rise) for r in alerts.collect()] == [(None, 4, 6.0, 3.0)]
    plan = alerts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
