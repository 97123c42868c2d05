"""Alerts on transfer services that became clearly dearer, from a stream of quotes.

The stream maintains one row per service and quarter: the mean cost of its
quotes. Alerts compare these rows, not the quotes, so a quote that arrives late
simply changes its quarter's mean, and with it adds, changes or withdraws
alerts. What comes out depends only on the quotes that have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpanel.plans.quarterly import SERVICE_KEYS, quarterly_costs
from flowpanel.streaming.quote_rollup import StreamRollup

# Percentage points by which a cost must rise, and quarters back to the cost it is compared with.
LEAST_RISE = 2.0
QUARTERS_BACK = 4


def service_costs(quotes: DataFrame) -> DataFrame:
    """Mean cost of every service and quarter."""
    return quarterly_costs(quotes).groupBy(*SERVICE_KEYS, "year", "quarter").agg(F.avg("cost").alias("cost_pct"))


def rises(costs: DataFrame, least_rise: float = LEAST_RISE, quarters_back: int = QUARTERS_BACK) -> DataFrame:
    """Service quarters that cost over ``least_rise`` more than the latest earlier quarter with a cost."""
    number = F.col("year") * 4 + F.col("quarter")
    earlier = Window.partitionBy(*SERVICE_KEYS).orderBy("year", "quarter")
    compared = costs.withColumn("number", number).select(
        *SERVICE_KEYS, "year", "quarter", "cost_pct",
        F.lag("cost_pct").over(earlier).alias("previous_cost_pct"),
        (F.col("number") - F.lag("number").over(earlier)).alias("quarters"),
    )
    compared = compared.withColumn("rise", F.col("cost_pct") - F.col("previous_cost_pct"))
    return compared.where((F.col("rise") > least_rise) & (F.col("quarters") <= quarters_back)).drop("quarters")


class PriceAlertStream(StreamRollup):
    """Service costs maintained from a stream under ``folder``, and the alerts on them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [*SERVICE_KEYS, "year", "quarter"], service_costs)

    def alerts(self, least_rise: float = LEAST_RISE) -> DataFrame:
        """Alerts on all quotes that have arrived so far.

        The costs are shuffled once, by all keys of a service but its amount: for a
        window, Spark rewrites keys that are floating-point numbers, and would not
        see that the rows already lie together.
        """
        together = [key for key in SERVICE_KEYS if key != "denomination_amount"]
        return rises(self.current(together), least_rise)
