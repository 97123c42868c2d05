"""Reports over the regional panel: inflows by origin, inflows as a share of
GDP, trends, and the main source of each receiver.

Each report is one grouped aggregate (one shuffle with map-side partial
aggregation) over the panel, plus at most a rank. Ranks are windows over the
aggregated rows, partitioned by year; the aggregated rows are bounded by the
region's receivers times two origins per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.operators.aggregate import complete_case_groups, strict_sum, sum_or_zero
from flowpanel.operators.ranking import position_by, rank_items_by_mean
from flowpanel.plans.panel import REGION_ORIGIN, REST_ORIGIN

REPORT_YEAR = 2017
REGION_SOURCE = "SSA"
REST_SOURCE = "ROW"
GDP_SCALE = 1_000_000.0  # flows are in US$ million, GDP in US$


def _one_year(panel: DataFrame, year: int) -> DataFrame:
    return panel.where(F.col("year") == year)


def received_by_origin_by_year(panel: DataFrame) -> DataFrame:
    """Inflow per year, receiver and origin, NULL if any amount is NULL."""
    grouped = panel.groupBy("year", "receiver_name", "origin").agg(
        strict_sum("amount").alias("received")
    )
    ranked = rank_items_by_mean(grouped, "receiver_name", "received", "receiver_rank", partition=["year"])
    return ranked.select("year", "receiver_name", "origin", "received", "receiver_rank")


def received_by_origin(panel: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year of ``received_by_origin_by_year``."""
    return received_by_origin_by_year(_one_year(panel, year)).drop("year")


def received_share_of_gdp_by_year(panel: DataFrame) -> DataFrame:
    """Inflow times 1e6 over mean receiver GDP, per year, receiver, origin.

    Groups without a share (GDP NULL or 0) are dropped before ranking.
    """
    grouped = panel.groupBy("year", "receiver_name", "origin").agg(
        sum_or_zero("amount").alias("received"),
        F.avg("gdp_receiver").alias("gdp"),
    )
    shared = grouped.withColumn(
        "share", F.try_divide(F.col("received") * F.lit(GDP_SCALE), F.col("gdp"))
    ).where(F.col("share").isNotNull())
    ranked = rank_items_by_mean(shared, "receiver_name", "share", "receiver_rank", partition=["year"])
    return ranked.select("year", "receiver_name", "origin", "received", "gdp", "share", "receiver_rank")


def received_share_of_gdp(panel: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year of ``received_share_of_gdp_by_year``."""
    return received_share_of_gdp_by_year(_one_year(panel, year)).drop("year")


def inflow_trend(panel: DataFrame) -> DataFrame:
    """Total inflow per origin and year, NULLs ignored, 0 when all NULL."""
    return panel.groupBy("origin", "year").agg(sum_or_zero("amount").alias("received"))


def mobile_share_trend(panel: DataFrame) -> DataFrame:
    """Unweighted mean of corridors' mobile-only share per year and origin;
    rows without quotes are left out."""
    return complete_case_groups(panel, ["year", "origin"], "mobile_share", agg="mean").select(
        "year", "origin", "mobile_share"
    )


def cost_by_access_trend(panel: DataFrame) -> DataFrame:
    """Mean total cost per access category and year; NULL category is a group."""
    return panel.groupBy("access_category", "year").agg(F.avg("total_cost_pct").alias("total_cost_pct"))


def cost_by_origin_trend(panel: DataFrame) -> DataFrame:
    """Per origin and year: panel rows with a total cost, and the unweighted
    means of total cost percent and FX margin over those rows.

    Compares what sending money costs from inside the region with what it
    costs from the rest of the world, year by year.
    """
    priced = panel.where(F.col("total_cost_pct").isNotNull())
    return priced.groupBy("origin", "year").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.avg("total_cost_pct").alias("total_cost_pct"),
        F.avg("fx_margin").alias("fx_margin"),
    )


def main_source_by_year(panel: DataFrame) -> DataFrame:
    """Per year and receiver: inflow from the region and from the rest, the
    total and the larger origin, with a position by total descending.

    The pivot is two conditional aggregates in one pass, so it needs a
    single shuffle; a receiver without one origin's group gets NULL there.
    """
    sums = complete_case_groups(panel, ["year", "receiver_name", "origin"], "amount", agg="sum")
    origin = F.col("origin")
    amount = F.col("amount")
    wide = sums.groupBy("year", "receiver_name").agg(
        F.max(F.when(origin == REGION_ORIGIN, amount)).alias("from_region"),
        F.max(F.when(origin == REST_ORIGIN, amount)).alias("from_rest"),
    )
    region, rest = F.col("from_region"), F.col("from_rest")
    labelled = wide.withColumns(
        {
            "total": region + rest,
            "main_source": F.when(region > rest, F.lit(REGION_SOURCE)).when(
                region <= rest, F.lit(REST_SOURCE)
            ),
        }
    )
    positioned = position_by(
        labelled,
        [F.col("total").desc_nulls_last(), F.col("receiver_name").asc_nulls_last()],
        partition=["year"],
    )
    return positioned.select(
        "year", "receiver_name", "from_region", "from_rest", "total", "main_source", "position"
    )


def main_source(panel: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year of ``main_source_by_year``."""
    return main_source_by_year(_one_year(panel, year)).drop("year")
