"""Transfer costs by quarter: the cheapest firms, a matched-service index and
how long corridors stay dear."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpanel.functions.columns import nan_to_null
from flowpanel.operators.joins import left_join_null_safe

PERIOD_PATTERN = r"^([0-9]{4})_([1-4])Q\z"
MARKET_KEYS = ("year", "quarter", "sender_code", "receiver_code", "denomination_amount")
SERVICE_KEYS = ("sender_code", "receiver_code", "firm_name", "denomination_amount")
CHEAPEST = 3


def quarterly_costs(quotes: DataFrame) -> DataFrame:
    """Quotes with a total cost whose period is ``<year>_<quarter>Q``."""
    return quotes.where(F.col("period").rlike(PERIOD_PATTERN)).select(
        F.regexp_extract("period", PERIOD_PATTERN, 1).cast("int").alias("year"),
        F.regexp_extract("period", PERIOD_PATTERN, 2).cast("int").alias("quarter"),
        F.col("source_code").alias("sender_code"),
        F.col("destination_code").alias("receiver_code"),
        "firm_name",
        nan_to_null("cc2_denomination_amount").alias("denomination_amount"),
        nan_to_null("cc2_total_cost_pct").alias("cost"),
    ).where("cost is not null")


def cheapest_firms(quotes: DataFrame) -> DataFrame:
    """Per corridor, quarter and amount sent: the cheapest firm, the mean of
    the three cheapest and the mean of all firms, each at its lowest cost.

    The three cheapest are ranked apart from the means, because Spark then
    drops all but three firms a group in every task before it shuffles them;
    the means combine partially, so no market is gathered in one task.
    """
    firms = quarterly_costs(quotes).groupBy(*MARKET_KEYS, "firm_name").agg(F.min("cost").alias("cost"))
    by_cost = Window.partitionBy(*MARKET_KEYS).orderBy("cost", "firm_name")
    cheapest = firms.withColumn("place", F.row_number().over(by_cost)).where(F.col("place") <= CHEAPEST)
    cheapest = cheapest.groupBy(*MARKET_KEYS).agg(
        F.min_by("firm_name", "place").alias("cheapest_firm"),
        F.min("cost").alias("lowest_cost_pct"),
        F.avg("cost").alias("cheapest_three_pct"),
    )
    markets = firms.groupBy(*MARKET_KEYS).agg(F.count("*").alias("firms"), F.avg("cost").alias("mean_cost_pct"))
    return left_join_null_safe(markets, cheapest, [(k, k) for k in MARKET_KEYS]).select(
        *MARKET_KEYS, "firms", "cheapest_firm", "lowest_cost_pct", "cheapest_three_pct", "mean_cost_pct"
    )


def matched_cost_index(quotes: DataFrame) -> DataFrame:
    """Per quarter: the mean cost of all services, and an index that moves only
    with services that were also priced in the quarter before.

    A service is one firm's offer for a corridor and amount. Its quarters are
    few, so a window over them finds the cost of the quarter before, sorting
    each task's rows on disk where memory is short. The level is summed over
    one row per quarter, which a single task holds easily.
    """
    number = (F.col("year") * 4 + F.col("quarter") - 1).alias("at")
    costs = quarterly_costs(quotes).groupBy(*SERVICE_KEYS, number).agg(F.avg("cost").alias("own"))
    earlier = Window.partitionBy(*SERVICE_KEYS).orderBy("at")
    is_next = F.lag("at").over(earlier) == F.col("at") - 1
    services = costs.select("at", "own", F.when(is_next, F.lag("own").over(earlier)).alias("previous"))
    quarters = services.groupBy("at").agg(
        F.count("*").alias("services"),
        F.avg("own").alias("mean_cost_pct"),
        F.count("previous").alias("matched"),
        F.avg(F.col("own") - F.col("previous")).alias("matched_change"),
    )
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.first("mean_cost_pct").over(so_far) + F.sum(F.coalesce("matched_change", F.lit(0.0))).over(so_far)
    return quarters.select(
        F.floor(F.col("at") / 4).cast("int").alias("year"),
        (F.col("at") % 4 + 1).cast("int").alias("quarter"),
        "services", "mean_cost_pct", "matched", "matched_change",
        level.alias("matched_level"),
    )


# Costs closer to the mean than this share of it count as equal to it.
EQUAL_COST = 1e-12


def corridor_cost_spells(quotes: DataFrame) -> DataFrame:
    """Runs of consecutive quarters in which a corridor is dearer than the
    others, or is not.

    A corridor is dear in a quarter if its mean cost lies above the mean of all
    corridors' costs. A quarter without a cost ends a spell. The windows see
    one row per corridor and quarter, never the quotes themselves.
    """
    corridor = ["sender_code", "receiver_code"]
    number = (F.col("year") * 4 + F.col("quarter") - 1).alias("number")
    costs = quarterly_costs(quotes).groupBy(*corridor, number).agg(F.avg("cost").alias("cost"))
    market = costs.groupBy("number").agg(F.avg("cost").alias("market"))
    above = F.col("cost") - F.col("market") > EQUAL_COST * F.abs("market")
    marked = costs.join(market, "number").select(*corridor, "number", "cost", above.alias("dear"))
    # Within a run of consecutive quarters, the number grows as fast as the place.
    place = F.row_number().over(Window.partitionBy(*corridor, "dear").orderBy("number"))
    spells = marked.withColumn("run", F.col("number") - place).groupBy(*corridor, "dear", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last"),
        F.count("*").alias("quarters"), F.avg("cost").alias("mean_cost_pct"),
    )
    return spells.select(
        *corridor,
        *[
            part.cast("int").alias(f"{end}_{name}")
            for end in ("first", "last")
            for name, part in (("year", F.floor(F.col(end) / 4)), ("quarter", F.col(end) % 4 + 1))
        ],
        "dear", "quarters", "mean_cost_pct",
    )
