"""Repairs for codes and names that miss their match only by case or outer
white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.plans.matrices import REMITTANCE, matrix_kind

# Spaces, tabs, line breaks and no-break spaces at either end of a text.
OUTER_SPACE = r"^[ \t\r\n\xA0]+|[ \t\r\n\xA0]+\z"


def _folded(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, OUTER_SPACE, ""))


def key_repairs(cells: DataFrame, quotes: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per field and value that is no valid code or name: its number
    of rows, and the only valid value that is equal apart from case and outer
    white space (NULL if there is none or more than one).

    Values are counted before they are compared, so the joins see one row per
    distinct value, however often it occurs. Both codes of the quotes are
    counted in one pass.
    """
    count = F.count("*").alias("rows")
    codes = quotes.groupingSets([["source_code"], ["destination_code"]], "source_code", "destination_code").agg(
        F.when(F.grouping("source_code") == 0, "source_code").otherwise("destination_code").alias("field"), count
    )
    codes = codes.select(
        "field", F.lit("receiver_code").alias("kind"),
        F.coalesce("source_code", "destination_code").alias("value"), "rows",
    )
    headers = cells.where((matrix_kind(F.col("file_name")) == REMITTANCE) & F.col("sender_code").isNotNull())
    names = headers.groupBy(F.col("receiver_header").alias("value")).agg(count).select(
        F.lit("receiver_header").alias("field"), F.lit("receiver_name").alias("kind"), "value", "rows"
    )
    values = codes.unionAll(names).where("value is not null")

    valid = lookup.unpivot([], ["receiver_code", "receiver_name"], "kind", "valid").where("valid is not null").distinct()
    repairs = valid.groupBy("kind", _folded(F.col("valid")).alias("folded")).agg(
        F.min("valid").alias("least"), F.max("valid").alias("greatest")
    )
    known = valid.withColumnRenamed("valid", "value")
    unknown = values.join(known, ["kind", "value"], "left_anti").withColumn("folded", _folded(F.col("value")))
    return unknown.join(repairs, ["kind", "folded"], "left").select(
        "field", "value", "rows", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("repaired")
    )
