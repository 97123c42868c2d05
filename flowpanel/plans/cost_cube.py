"""Transfer costs by every combination of year, origin, access category and firm type."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.operators.joins import semi_join_values
from flowpanel.plans.panel import REGION_ORIGIN, REST_ORIGIN
from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

CUBE_COLUMNS = ("year", "origin", "access_category", "firm_type")


def cost_cube(clean: DataFrame, region: DataFrame) -> DataFrame:
    """Quotes, corridors and mean cost for every combination of year, origin,
    access category and firm type, with all subtotals.

    ``grouped_by`` names the columns of a row's combination, which tells a NULL
    category from a subtotal. The quotes are first added up per combination and
    corridor. These sums are stored and read once for each of the sixteen
    groupings, so a task holds the groups of one grouping and not of all.
    """
    members = region.select("country_code").distinct()
    quotes = semi_join_values(clean, "receiver_code", members, "country_code")
    senders = members.select(F.col("country_code").alias("__sender"))
    quotes = quotes.join(senders, quotes["sender_code"] == senders["__sender"], "left")
    origin = F.when(F.col("__sender").isNotNull(), REGION_ORIGIN).otherwise(REST_ORIGIN).alias("origin")
    cells = quotes.groupBy(
        "year", origin, "access_category", "firm_type", F.struct("sender_code", "receiver_code").alias("corridor")
    ).agg(
        F.count("*").alias("quotes"), F.count("total_cost_pct").alias("priced"), F.sum("total_cost_pct").alias("cost")
    )
    cells = write_table(cells, new_run_folder(clean.sparkSession, "cost-cube"))

    def grouping(columns: tuple[str, ...]) -> DataFrame:
        corridors = cells.groupBy(*columns, "corridor").agg(*[F.sum(c).alias(c) for c in ("quotes", "priced", "cost")])
        groups = corridors.groupBy(*columns).agg(
            F.sum("quotes").alias("quotes"),
            F.sum("priced").alias("priced_quotes"),
            F.count("*").alias("corridors"),
            F.try_divide(F.sum("cost"), F.sum("priced")).alias("mean_cost_pct"),
        )
        # Without any quote, the grand total is a row all the same.
        return groups.where("corridors > 0").select(
            F.lit(",".join(columns)).alias("grouped_by"),
            *[F.col(c) if c in columns else F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in CUBE_COLUMNS],
            "quotes", "priced_quotes", "corridors", "mean_cost_pct",
        )

    subsets = [c for size in range(len(CUBE_COLUMNS) + 1) for c in combinations(CUBE_COLUMNS, size)]
    return reduce(DataFrame.unionAll, map(grouping, subsets))
