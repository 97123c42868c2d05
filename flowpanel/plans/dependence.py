"""How far countries' inflows depend on each sender, directly or through others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import nan_to_null

WORLD = "WLD"
# Part of a country's importance that it passes on to the senders of its inflow.
PASSED_ON = 0.85
# Receivers are the columns of a matrix workbook; their shares form a small dense system.
MOST_RECEIVERS = 3000

IMPORTANCE_SCHEMA = "year int, country_code string, of_receivers double, base double"


def _receiver_importance(shares: list, receivers: list, countries: int) -> tuple[np.ndarray, float]:
    """Importance of the year's receivers, and what every country gets whoever depends on it."""
    place = {code: i for i, code in enumerate(receivers)}
    passed = np.zeros((len(receivers), len(receivers)))
    for row in shares:
        passed[place[row["sender_code"]], place[row["receiver_code"]]] = PASSED_ON * row["share"]
    # Every receiver's importance is a multiple of the base, which in turn
    # holds the importance of all countries without inflow.
    multiple = np.linalg.solve(np.eye(len(receivers)) - passed, np.ones(len(receivers)))
    base = 1 / (countries + PASSED_ON * multiple.sum())
    return base * multiple, float(base)


def sender_importance(flows: DataFrame) -> DataFrame:
    """Per year and country: its ``importance`` to others' inflows, and what it sent and received.

    A country is important if others get much of their inflow from it, the more
    so if those are important senders themselves. The importance of a year's
    countries adds up to 1. Only receivers depend on anyone, so the equations
    among receivers are solved first; that of all others then follows by a join.
    """
    flows = flows.select("year", "sender_code", "receiver_code", nan_to_null("amount").alias("amount")).where(
        "amount > 0 and receiver_code is not null and sender_code <> receiver_code"
    ).where((F.col("sender_code") != WORLD) & (F.col("receiver_code") != WORLD))
    edges = flows.groupBy("year", "sender_code", "receiver_code").agg(F.sum("amount").alias("amount"))
    received = edges.groupBy("year", "receiver_code").agg(F.sum("amount").alias("received"))
    shares = edges.join(received, ["year", "receiver_code"]).withColumn("share", F.col("amount") / F.col("received"))
    ends = F.inline(F.array(
        F.struct(F.col("sender_code").alias("country_code"), F.col("amount").alias("sent"), F.lit(0.0).alias("received")),
        F.struct(F.col("receiver_code").alias("country_code"), F.lit(0.0).alias("sent"), F.col("amount").alias("received")),
    ))
    countries = edges.select("year", ends).groupBy("year", "country_code").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")
    )

    sizes = {r["year"]: r["n"] for r in countries.groupBy("year").agg(F.count("*").alias("n")).collect()}
    receivers: dict[int, list] = {}
    for row in received.select("year", "receiver_code").limit(len(sizes) * MOST_RECEIVERS + 1).collect():
        receivers.setdefault(row["year"], []).append(row["receiver_code"])
    if any(len(codes) > MOST_RECEIVERS for codes in receivers.values()):
        raise ValueError(f"more than {MOST_RECEIVERS} receivers in a year")
    codes = received.select("year", F.col("receiver_code").alias("sender_code"))
    among = shares.join(codes, ["year", "sender_code"], "left_semi").select(
        "year", "sender_code", "receiver_code", "share"
    )
    by_year: dict[int, list] = {year: [] for year in receivers}
    for row in among.collect():  # at most the square of a year's receivers
        by_year[row["year"]].append(row)
    solved = []
    for year, found in by_year.items():
        values, base = _receiver_importance(found, receivers[year], sizes[year])
        solved += [(year, code, value, base) for code, value in zip(receivers[year], values.tolist(), strict=True)]

    importance = flows.sparkSession.createDataFrame(solved, IMPORTANCE_SCHEMA)
    passed = shares.join(
        importance.select("year", F.col("country_code").alias("receiver_code"), "of_receivers"),
        ["year", "receiver_code"],
    ).groupBy("year", F.col("sender_code").alias("country_code")).agg(
        (PASSED_ON * F.sum(F.col("share") * F.col("of_receivers"))).alias("from_others")
    )
    bases = importance.select("year", "base").distinct()
    return countries.join(passed, ["year", "country_code"], "left").join(bases, "year").select(
        "year", "country_code", (F.col("base") + F.coalesce("from_others", F.lit(0.0))).alias("importance"),
        "sent", "received",
    )
