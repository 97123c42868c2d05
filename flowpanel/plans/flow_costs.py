"""Flows into the study region weighed by their costs, and with the values of
survey years carried to the years between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import nan_to_null
from flowpanel.operators.aggregate import sum_or_zero
from flowpanel.operators.joins import left_join_null_safe, semi_join_values
from flowpanel.plans.panel import FLOW_COLUMNS
from flowpanel.plans.quotes import COST_KEYS


def remittance_cost_burden(flows: DataFrame, costs: DataFrame, region: DataFrame) -> DataFrame:
    """Per receiver in the region and year: what senders paid for their
    transfers, and how much of the inflow has a known price.

    A flow is priced if both its amount and its corridor's total cost for the
    year are known. Without priced flows the two cost rates are NULL.
    """
    flows = semi_join_values(flows, "receiver_code", region, "country_code")
    priced = left_join_null_safe(flows, costs.select(*COST_KEYS, "total_cost_pct"), [(k, k) for k in COST_KEYS])
    amount, cost = F.col("amount"), F.col("total_cost_pct")
    is_priced = amount.isNotNull() & cost.isNotNull()
    burden = priced.groupBy("year", "receiver_code").agg(
        sum_or_zero("amount").alias("received"),
        F.coalesce(F.sum(F.when(is_priced, amount)), F.lit(0.0)).alias("priced_amount"),
        F.coalesce(F.sum(amount * cost / 100), F.lit(0.0)).alias("cost_paid"),
        F.avg(F.when(is_priced, cost)).alias("simple_cost_pct"),
        F.count_distinct(F.when(is_priced, F.col("sender_code"))).alias("priced_corridors"),
    )
    return burden.select(
        "year", "receiver_code", "received", "priced_amount", "cost_paid",
        F.try_divide(100 * F.col("cost_paid"), F.col("priced_amount")).alias("weighted_cost_pct"),
        "simple_cost_pct", "priced_corridors",
    )


def latest_known_costs(flows: DataFrame, costs: DataFrame, region: DataFrame) -> DataFrame:
    """The region's flows with the latest total cost known by their year.

    ``cost_year`` is the year of that cost and ``cost_age`` how many years it
    is behind the flow. A later price is never used. All costs of a corridor
    travel as one array, which is as long as there are survey years, so the
    flows are joined once however many prices lie before them.
    """
    corridor = ["sender_code", "receiver_code"]
    known = costs.where("year is not null and total_cost_pct is not null").groupBy(*corridor).agg(
        F.collect_list(F.struct("year", "total_cost_pct")).alias("known")
    )
    flows = semi_join_values(flows.select(*FLOW_COLUMNS), "receiver_code", region, "country_code")
    joined = left_join_null_safe(flows, known, [(k, k) for k in corridor])
    latest = F.array_max(F.filter("known", lambda k: k["year"] <= F.col("year"))).alias("latest")
    return joined.select(*FLOW_COLUMNS, latest).select(
        *FLOW_COLUMNS,
        F.col("latest.total_cost_pct").alias("total_cost_pct"),
        F.col("latest.year").alias("cost_year"),
        (F.col("year") - F.col("latest.year")).alias("cost_age"),
    )


def _known_values(table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the mean value of every year that has one, as ``known``: an
    array of (year, value), which is as long as there are survey years."""
    yearly = table.select(*keys, "year", nan_to_null(value).alias("value")).where("value is not null")
    yearly = yearly.groupBy(*keys, "year").agg(F.avg("value").alias("value"))
    return yearly.groupBy(*keys).agg(F.collect_list(F.struct("year", "value")).alias("known"))


def _value_at(known: Column, year: Column) -> tuple[Column, Column]:
    """The value of ``year``, on a straight line between the nearest known
    years if it has none of its own, and whether it comes from such a line."""
    before = F.array_max(F.filter(known, lambda k: k["year"] <= year))
    after = F.array_min(F.filter(known, lambda k: k["year"] >= year))
    share = (year - before["year"]) / (after["year"] - before["year"])
    own = before["year"] == year
    value = F.when(own, before["value"]).otherwise(
        before["value"] + (after["value"] - before["value"]) * share
    )
    return value, F.coalesce(~own & after.isNotNull(), F.lit(False))


def panel_filled_years(flows: DataFrame, stock: DataFrame, indicators: DataFrame, region: DataFrame) -> DataFrame:
    """The region's flows with migrant stock and the sender's account
    ownership, filled between survey years.

    Nothing is carried past the first or last known year.
    """
    filled = semi_join_values(flows.select(*FLOW_COLUMNS), "receiver_code", region, "country_code")
    corridor = ["sender_name", "sender_code", "receiver_name"]
    of_stock = _known_values(stock, corridor, "migrant_stock").withColumnRenamed("known", "known_stock")
    ownership = _known_values(indicators, ["country_code"], "account_ownership")
    filled = left_join_null_safe(filled, of_stock, [(k, k) for k in corridor])
    filled = left_join_null_safe(filled, ownership, [("sender_code", "country_code")])
    stock_value, stock_filled = _value_at(F.col("known_stock"), F.col("year"))
    owner_value, owner_filled = _value_at(F.col("known"), F.col("year"))
    return filled.select(
        *FLOW_COLUMNS,
        stock_value.alias("migrant_stock"), stock_filled.alias("stock_filled"),
        owner_value.alias("account_ownership"), owner_filled.alias("ownership_filled"),
    )
