"""What every corridor would send if only migrants and the countries' totals counted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import nan_to_null
from flowpanel.operators.joins import left_join_null_safe, semi_join_values
from flowpanel.plans.dependence import WORLD
from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

# Largest relative difference between expected and actual totals, and rounds after which none is found.
TOTAL_TOL = 1e-10
MOST_ROUNDS = 1000
# Earlier rounds from which the next factors are extrapolated.
MEMORY = 6

FACTOR_SCHEMA = "year int, receiver_code string, factor double"


def _next_logs(logs: list[np.ndarray], moves: list[np.ndarray]) -> np.ndarray:
    """Logarithms of the next factors, extrapolated from those of the last rounds and how they moved."""
    plain = logs[-1] + moves[-1]
    if len(logs) < 2:
        return plain
    of_moves, of_logs = np.diff(moves, axis=0).T, np.diff(logs, axis=0).T
    return plain - (of_logs + of_moves) @ np.linalg.lstsq(of_moves, moves[-1], rcond=1e-10)[0]


def expected_flows(flows: DataFrame, stock: DataFrame, region: DataFrame) -> DataFrame:
    """Amount of every corridor and year beside the expected one, and their ratio.

    The expected amount is the migrant stock times a factor of the sender and
    one of the receiver, such that every sender's and receiver's expected
    amounts add up to what it really sent or received that year. Given the
    receivers' factors, those of the senders follow from their totals, so each
    round only carries one number per receiver and year: the factor, scaled by
    how far the receiver's expected total was off and extrapolated from the
    rounds before.
    """
    keys = ["sender_name", "sender_code", "receiver_name", "year"]
    stocks = stock.select(*keys, nan_to_null("migrant_stock").alias("migrant_stock"))
    stocks = stocks.groupBy(*keys).agg(F.sum("migrant_stock").alias("migrant_stock"))
    own = semi_join_values(flows.where(F.col("sender_code") != WORLD), "receiver_code", region, "country_code")
    joined = left_join_null_safe(own, stocks, [(k, k) for k in keys]).where("amount > 0 and migrant_stock > 0")
    corridors = joined.groupBy("year", "sender_code", "receiver_code").agg(
        F.sum("amount").alias("amount"), F.sum("migrant_stock").alias("migrant_stock")
    )
    spark = flows.sparkSession
    corridors = write_table(corridors, new_run_folder(spark, "corridor-stocks"))

    receivers = [tuple(r) for r in corridors.select("year", "receiver_code").distinct().collect()]
    places = {receiver: i for i, receiver in enumerate(receivers)}
    logs, moves = [np.zeros(len(receivers))], []
    for _ in range(MOST_ROUNDS):
        factors = np.exp(logs[-1]).tolist()
        table = spark.createDataFrame([(*r, f) for r, f in zip(receivers, factors, strict=True)], FACTOR_SCHEMA)
        weighed = corridors.join(table, ["year", "receiver_code"]).withColumn(
            "weight", F.col("migrant_stock") * F.col("factor")
        )
        senders = weighed.groupBy("year", "sender_code").agg(
            (F.sum("amount") / F.sum("weight")).alias("of_sender")
        )
        expected = weighed.join(senders, ["year", "sender_code"]).withColumn(
            "expected_amount", F.col("weight") * F.col("of_sender")
        )
        ratios = np.ones(len(receivers))
        totals = expected.groupBy("year", "receiver_code").agg(F.sum("amount") / F.sum("expected_amount"))
        for year, code, ratio in totals.collect():
            ratios[places[year, code]] = ratio
        if np.abs(ratios - 1).max(initial=0) <= TOTAL_TOL:
            return expected.select(
                "year", "sender_code", "receiver_code", "amount", "migrant_stock", "expected_amount",
                (F.col("amount") / F.col("expected_amount")).alias("ratio"),
            )
        moves.append(np.log(ratios))
        logs.append(_next_logs(logs, moves))
        logs, moves = logs[-MEMORY:], moves[1 - MEMORY :]
    raise RuntimeError(f"the totals still differ after {MOST_ROUNDS} rounds")
