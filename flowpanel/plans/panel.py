"""The corridor-year panel of the study region, and the model panel.

The panel starts from the remittance flows into the region and adds, by
left joins, migrant stock, both countries' indicators and the annual
corridor costs. Join choices:

- The region filter is a semi-join against the small member table and
  runs first, before any join.
- Migrant stock and annual costs are keyed by corridor and year, a key with
  many values, so they sort-merge (or broadcast, if adaptive execution
  measures them small).
- The receiver's indicators are keyed by one of the region's few countries.
  A sort-merge join on so few keys would leave most tasks idle, so the
  indicator table is cut to the region's countries first, which bounds it by
  region size times years; adaptive execution then measures it and
  broadcasts it.
- The sender's indicators are keyed by sending area and year, a key with
  many values, so they sort-merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import corridor_id, safe_divide, safe_log
from flowpanel.operators.joins import (
    left_join_null_safe,
    semi_join_values,
    suffix_columns,
)
from flowpanel.plans.indicators import INDICATOR_COLUMNS
from flowpanel.plans.quotes import COST_COLUMNS, COST_KEYS

# Origin labels, decided by whether the sender is a region member.
REGION_ORIGIN = "Sub-Saharan Africa"
REST_ORIGIN = "Rest of the World"

FLOW_COLUMNS = ("sender_name", "sender_code", "receiver_name", "receiver_code", "year", "amount")
COST_VALUE_COLUMNS = tuple(c for c in COST_COLUMNS if c not in COST_KEYS)
ROLE_COLUMNS = ("country_name", *INDICATOR_COLUMNS)
PANEL_COLUMNS = (
    *FLOW_COLUMNS,
    "migrant_stock",
    *[f"{c}_sender" for c in ROLE_COLUMNS],
    *[f"{c}_receiver" for c in ROLE_COLUMNS],
    *COST_VALUE_COLUMNS,
    "origin",
)
MODEL_COLUMNS = (*PANEL_COLUMNS, "fee_ratio", "fx_premium", "corridor_id")
COST_MARKER = "__has_costs"


def _role_indicators(indicators: DataFrame, suffix: str) -> DataFrame:
    return suffix_columns(
        indicators.select("country_code", "year", *ROLE_COLUMNS), suffix, keep=("country_code", "year")
    )


def quotes_of_panel(quotes: DataFrame, years: DataFrame, region: DataFrame) -> DataFrame:
    """Clean quotes whose annual costs can meet a row of the panel: those to a
    receiver in the region, in one of the flows' years (NULL equals NULL).

    There are as many years as four digits can write, so they are broadcast,
    and no quote is shuffled to be left out.
    """
    quotes = semi_join_values(quotes, "receiver_code", region, "country_code")
    known = F.broadcast(years.select(F.col("year").alias("__year")))
    return quotes.join(known, quotes["year"].eqNullSafe(known["__year"]), "left_semi")


def regional_panel(
    flows: DataFrame,
    stock: DataFrame,
    indicators: DataFrame,
    costs: DataFrame | None,
    region: DataFrame,
    keep_cost_marker: bool = False,
) -> DataFrame:
    """One row per regional flow and each match of its joins.

    Keys compare exactly with NULL equal to NULL. Unmatched parts are NULL.
    With ``keep_cost_marker`` a boolean column tells whether the row found
    an annual cost row. Without ``costs`` the panel has the same rows, since
    costs have one row per key, but no cost columns.
    """
    members = region.select("country_code").distinct()
    panel = semi_join_values(flows.select(*FLOW_COLUMNS), "receiver_code", members, "country_code")

    panel = left_join_null_safe(
        panel,
        stock.select("sender_name", "sender_code", "receiver_name", "year", "migrant_stock"),
        [("sender_name", "sender_name"), ("sender_code", "sender_code"),
         ("receiver_name", "receiver_name"), ("year", "year")],
    )

    sender_side = _role_indicators(indicators, "_sender")
    panel = left_join_null_safe(
        panel, sender_side, [("sender_code", "country_code"), ("year", "year")]
    )

    receiver_rows = semi_join_values(indicators, "country_code", members, "country_code")
    receiver_side = _role_indicators(receiver_rows, "_receiver")
    panel = left_join_null_safe(
        panel, receiver_side, [("receiver_code", "country_code"), ("year", "year")]
    )

    if costs is not None:
        cost_side = costs.select(*COST_COLUMNS).withColumn(COST_MARKER, F.lit(True))
        panel = left_join_null_safe(
            panel,
            cost_side,
            [("sender_code", "sender_code"), ("receiver_code", "receiver_code"), ("year", "year")],
        )

    member_codes = members.select(F.col("country_code").alias("__origin_code"))
    panel = panel.join(member_codes, panel["sender_code"] == member_codes["__origin_code"], "left")
    panel = panel.withColumn(
        "origin",
        F.when(F.col("__origin_code").isNotNull(), F.lit(REGION_ORIGIN)).otherwise(F.lit(REST_ORIGIN)),
    ).drop("__origin_code")

    columns = [c for c in PANEL_COLUMNS if costs is not None or c not in COST_VALUE_COLUMNS]
    if keep_cost_marker:
        columns.append(COST_MARKER)
    if keep_cost_marker:
        panel = panel.withColumn(COST_MARKER, F.coalesce(F.col(COST_MARKER), F.lit(False)))
    return panel.select(*columns)


def model_panel(panel: DataFrame) -> DataFrame:
    """The panel plus fee ratio, FX premium and corridor id.

    fee_ratio = fee / send_amount; fx_premium = ln(bank_fx_rate / fx_rate).
    A NULL operand, a zero divisor or a non-positive ratio under the log
    gives NULL.
    """
    return panel.withColumns(
        {
            "fee_ratio": safe_divide("fee", "send_amount"),
            "fx_premium": safe_log(safe_divide("bank_fx_rate", "fx_rate")),
            "corridor_id": corridor_id("sender_code", "receiver_code"),
        }
    ).select(*MODEL_COLUMNS)


def cost_coverage(marked_panel: DataFrame) -> DataFrame:
    """Per year and origin: rows, rows with and without an annual cost row,
    and rows without an amount."""
    marker = F.col(COST_MARKER)
    return marked_panel.groupBy("year", "origin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(marker).alias("rows_with_costs"),
        F.count_if(~marker).alias("rows_without_costs"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )
