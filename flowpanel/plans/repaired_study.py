"""The study on repaired tables, and its results beside the original ones.

Four faults of the raw tables are repaired: quotes sent more than once count
once, periods written ``2017Q1`` become ``2017_1Q``, codes and receiver names
get the repairs of ``key_repairs``, and cells such as ``1,234.5`` are read as
numbers. The raw tables themselves stay as they are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpanel.plans.models import BASIC_MODELS, fit_models
from flowpanel.plans.panel import model_panel
from flowpanel.plans.quotes import duplicate_quotes
from flowpanel.plans.repairs import key_repairs
from flowpanel.plans.study import Study
from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
COMPACT_PERIOD = r"^([0-9]{4})Q([1-4])\z"

ESTIMATES_SCHEMA = "measure string, year int, origin string, original double, repaired double"


def without_group_commas(text: Column) -> Column:
    """A number with commas between groups of three digits without them; other texts as they are."""
    return F.when(F.trim(text).rlike(GROUPED_NUMBER), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def with_repaired_values(table: DataFrame, field: str, repairs: DataFrame) -> DataFrame:
    """``table`` with every value of ``field`` that has a repair replaced by it."""
    known = repairs.where((F.col("field") == field) & F.col("repaired").isNotNull()).select(
        F.col("value").alias("__value"), F.col("repaired").alias("__repaired")
    )
    joined = table.join(known, table[field] == known["__value"], "left")
    return joined.withColumn(field, F.coalesce("__repaired", field)).select(*table.columns)


class OriginalStudy(Study):
    """The study's plans over the raw tables.

    The receiver codes and the indicators come from columns that no repair
    changes. They are stored once, and both studies read them.
    """

    def _stored(self, name: str, table: DataFrame) -> DataFrame:
        return write_table(table, new_run_folder(self.spark, name))

    @cached_property
    def lookup(self) -> DataFrame:
        return self._stored("lookup", super().lookup)

    @cached_property
    def indicators(self) -> DataFrame:
        return self._stored("indicators", super().indicators)


class RepairedStudy(Study):
    """The study's plans over the repaired cells and quotes.

    The repairs and the repeated line numbers are stored once; the repaired
    tables are plans over the raw files, so no large table is copied.
    """

    def __init__(self, spark: SparkSession, data_dir: str, original: OriginalStudy | None = None):
        super().__init__(spark, data_dir)
        self.original = original or OriginalStudy(spark, data_dir)

    @property
    def lookup(self) -> DataFrame:
        return self.original.lookup

    @property
    def indicators(self) -> DataFrame:
        return self.original.indicators

    @cached_property
    def _repairs(self) -> DataFrame:
        raw = self.original
        folder = new_run_folder(self.spark, "repairs")
        return write_table(key_repairs(raw.cells, raw.quotes, raw.lookup), join_path(folder, "repairs"))

    @cached_property
    def cells(self) -> DataFrame:
        cells = super().cells.withColumn("cell_text", without_group_commas(F.col("cell_text")))
        return with_repaired_values(cells, "receiver_header", self._repairs)

    @cached_property
    def quotes(self) -> DataFrame:
        raw = super().quotes
        folder = new_run_folder(self.spark, "repeated-quotes")
        repeats = write_table(duplicate_quotes(raw, folder).select("line_no"), join_path(folder, "repeats"))
        quotes = raw.join(repeats, "line_no", "left_anti").select(*raw.columns)
        quotes = quotes.withColumn("period", F.regexp_replace("period", COMPACT_PERIOD, "$1_$2Q"))
        for field in ("source_code", "destination_code"):
            quotes = with_repaired_values(quotes, field, self._repairs)
        return quotes


def compare_panels(original: DataFrame, repaired: DataFrame) -> DataFrame:
    """Four measures per year and origin of either panel: rows, money
    received, rows with a cost, and their mean cost.

    A year and origin that one panel lacks counts as zero there, without a
    mean. Both panels are summed up in one aggregate.
    """
    columns = ["year", "origin", "amount", "total_cost_pct"]
    both = original.select(*columns, F.lit("original").alias("side")).unionAll(
        repaired.select(*columns, F.lit("repaired").alias("side"))
    )

    def measures(side: str) -> list[Column]:
        def own(column: str) -> Column:
            return F.when(F.col("side") == side, F.col(column))

        return [
            F.count_if(F.col("side") == side).cast("double").alias(f"{side}_rows"),
            F.coalesce(F.sum(own("amount")), F.lit(0.0)).alias(f"{side}_received"),
            F.count(own("total_cost_pct")).cast("double").alias(f"{side}_priced_rows"),
            F.avg(own("total_cost_pct")).alias(f"{side}_mean_cost_pct"),
        ]

    summed = both.groupBy("year", "origin").agg(*measures("original"), *measures("repaired"))
    lines = F.array(*[
        F.struct(
            F.lit(name).alias("measure"), "year", "origin",
            F.col(f"original_{name}").alias("original"), F.col(f"repaired_{name}").alias("repaired"),
        )
        for name in ("rows", "received", "priced_rows", "mean_cost_pct")
    ])
    return summed.select(F.inline(lines))


def compare_estimates(original: DataFrame, repaired: DataFrame) -> DataFrame:
    """The estimates of the basic models on both panels, one row per model and term.

    A dropped term, and every term of a model without residual degrees of
    freedom, is NULL.
    """

    def estimates(panel: DataFrame) -> dict[str, float | None]:
        fits = fit_models(model_panel(panel), BASIC_MODELS, require_df=False)
        return {
            f"{name}.{t.term}": t.estimate if fit.df_resid > 0 else None
            for name, fit in fits.items() for t in fit.terms
        }

    before, after = estimates(original), estimates(repaired)
    rows = [(term, None, None, estimate, after[term]) for term, estimate in before.items()]
    return original.sparkSession.createDataFrame(rows, ESTIMATES_SCHEMA)


def study_repaired(original: DataFrame, repaired: DataFrame) -> DataFrame:
    """Measures and estimates of two panels, and the change between them."""
    both = compare_panels(original, repaired).unionAll(compare_estimates(original, repaired))
    return both.withColumn("change", F.col("repaired") - F.col("original"))
