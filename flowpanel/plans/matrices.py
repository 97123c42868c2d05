"""Bilateral matrices: cells to edges, flows, migrant stock and the
receiver code lookup.

A matrix workbook has one row per sending area and one column per receiving
country. The cells arrive in long form (one row per cell), so every step is
a projection, a filter or a small aggregate; none depends on the set of
countries, and the cell table can grow by any number of sending areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import (
    is_decimal_text,
    is_missing_token,
    parse_decimal,
    year_after_prefix,
)
from flowpanel.operators.aggregate import sum_or_zero

# Workbook name prefixes of the two matrix kinds.
REMITTANCE_PREFIX = "bilateralremittancematrix"
MIGRATION_PREFIX = "bilateralmigrationmatrix"
REMITTANCE = "remittance"
MIGRATION = "migration"

# The migration matrix for 2013 stands in for 2014.
MIGRATION_YEAR_RELABEL = {2013: 2014}
# The remittance matrix whose senders give the receiver code lookup.
LOOKUP_YEAR = 2017

EDGE_COLUMNS = (
    "file_name", "sheet_row", "sheet_col", "kind", "year",
    "sender_name", "sender_code", "receiver_name", "value",
)


def matrix_kind(file_name: Column) -> Column:
    return (
        F.when(file_name.startswith(REMITTANCE_PREFIX), F.lit(REMITTANCE))
        .when(file_name.startswith(MIGRATION_PREFIX), F.lit(MIGRATION))
    )


def matrix_year(file_name: Column) -> Column:
    """Year of a matrix workbook from its name; relabelled for migration."""
    remit = year_after_prefix(file_name, REMITTANCE_PREFIX)
    migr = year_after_prefix(file_name, MIGRATION_PREFIX)
    for old, new in MIGRATION_YEAR_RELABEL.items():
        migr = F.when(migr == old, F.lit(new)).otherwise(migr)
    return F.coalesce(remit, migr)


def matrix_edges(cells: DataFrame) -> DataFrame:
    """One clean edge per cell with a sender code.

    Codes and names are kept as written, so totals rows with a code and
    self corridors stay. The value is the cell read as a plain decimal
    number; missing tokens, junk and thousands separators give NULL.
    """
    fn = F.col("file_name")
    return cells.where(F.col("sender_code").isNotNull()).select(
        "file_name",
        "sheet_row",
        "sheet_col",
        matrix_kind(fn).alias("kind"),
        matrix_year(fn).alias("year"),
        "sender_name",
        "sender_code",
        F.col("receiver_header").alias("receiver_name"),
        parse_decimal("cell_text").alias("value"),
    )


def receiver_lookup(cells: DataFrame, year: int = LOOKUP_YEAR) -> DataFrame:
    """Receiver name to code, from the senders of one year's remittance matrix.

    A name written with two codes gives two rows; names compare exactly.
    """
    fn = F.col("file_name")
    return (
        cells.where(
            fn.startswith(REMITTANCE_PREFIX)
            & (year_after_prefix(fn, REMITTANCE_PREFIX) == year)
            & F.col("sender_code").isNotNull()
        )
        .select(
            F.col("sender_name").alias("receiver_name"),
            F.col("sender_code").alias("receiver_code"),
        )
        .distinct()
    )


def header_lookup(edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """The lookup cut to the names that occur as receiver headers, so that it
    has as many names as the matrices have columns, however many senders
    there are."""
    headers = edges.where(F.col("kind") == REMITTANCE).select(F.col("receiver_name").alias("__header")).distinct()
    return lookup.join(headers, lookup["receiver_name"] == headers["__header"], "left_semi")


def remittance_flows(edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Remittance edges with their receiver code.

    The join key takes only as many values as the matrices have columns, so
    a sort-merge join would put each receiver's rows in one task. Pass the
    stored ``header_lookup``: Spark knows the size of a stored table when it
    plans the join, broadcasts it, and the flows are not shuffled.
    """
    flows = edges.where(F.col("kind") == REMITTANCE).select(
        "sender_name", "sender_code", "receiver_name", "year", F.col("value").alias("amount")
    )
    codes = lookup.withColumnRenamed("receiver_name", "__name")
    joined = flows.join(codes, flows["receiver_name"] == codes["__name"], "left")
    return joined.select(
        "sender_name", "sender_code", "receiver_name", "receiver_code", "year", "amount"
    )


def remittance_years(edges: DataFrame) -> DataFrame:
    """The years that have remittance edges, NULL included."""
    return edges.where(F.col("kind") == REMITTANCE).select("year").distinct()


def migrant_stock(edges: DataFrame) -> DataFrame:
    """Migration edges as stock rows; no receiver code is added."""
    return edges.where(F.col("kind") == MIGRATION).select(
        "sender_name", "sender_code", "receiver_name", "year",
        F.col("value").alias("migrant_stock"),
    )


def unmatched_receivers(flows: DataFrame) -> DataFrame:
    """Receiver headers with no code, whose flows leave the panel."""
    return (
        flows.where(F.col("receiver_code").isNull())
        .groupBy("receiver_name")
        .agg(
            F.count(F.lit(1)).alias("flow_rows"),
            F.count_distinct("year").cast("int").alias("years"),
            sum_or_zero("amount").alias("amount_total"),
        )
    )


def lookup_name_conflicts(lookup: DataFrame) -> DataFrame:
    """Receiver names the lookup maps to two or more codes.

    The code list per name is bounded by the number of codes written for one
    country name, so collecting it per group is safe.
    """
    return (
        lookup.where(F.col("receiver_code").isNotNull())
        .groupBy("receiver_name")
        .agg(F.array_sort(F.collect_set("receiver_code")).alias("codes"))
        .where(F.size("codes") >= 2)
    )


def matrix_cell_audit(cells: DataFrame) -> DataFrame:
    """Per workbook: numeric, missing-token, NULL and unreadable cells, and
    the rows without a sender code."""
    text = F.col("cell_text")
    numeric = is_decimal_text(text)
    token = is_missing_token(text, ("-", "", "NULL"))
    return cells.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(numeric).alias("numeric_cells"),
        F.count_if(token & ~numeric).alias("token_cells"),
        F.count_if(text.isNull()).alias("null_cells"),
        F.count_if(text.isNotNull() & ~numeric & ~token).alias("bad_cells"),
        F.count_distinct(F.when(F.col("sender_code").isNull(), F.col("sheet_row"))).alias(
            "rows_without_code"
        ),
    )
