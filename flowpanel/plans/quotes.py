"""Price survey quotes: typed quotes, checks, repeats and the annual
corridor cost rollup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowpanel.functions.columns import membership_flag, nan_to_null, year_of_period
from flowpanel.operators.aggregate import first_values, last_values
from flowpanel.operators.quantiles import group_quantiles
from flowpanel.session import join_path
from flowpanel.sources.sinks import write_table

# Access point labels flagged as mobile-only, and as several channels
# including a mobile phone.
MOBILE_LABELS = ("Mobile phone", "on mobile phone")
MULTI_ACCESS_LABELS = ("Agent,Internet,Mobile phone",)
# Category that serves as the baseline of the access dummies.
BASELINE_CATEGORY = "Others"

# Raw price column -> typed quote column.
PRICE_COLUMNS = {
    "cc2_lcu_amount": "send_amount",
    "cc2_denomination_amount": "denomination_amount",
    "cc2_lcu_fee": "fee",
    "cc2_lcu_fx_rate": "fx_rate",
    "cc2_fx_margin": "fx_margin",
    "cc2_total_cost_pct": "total_cost_pct",
    "inter_lcu_bank_fx": "bank_fx_rate",
}

CLEAN_COLUMNS = (
    "line_no", "file_name", "year", "sender_code", "receiver_code", "firm_type",
    "payment_instrument", "access_point", "access_category", "mobile_flag",
    "multi_access_flag", "speed", "send_amount", "denomination_amount",
    "currency_code", "fee", "fx_rate", "fx_margin", "total_cost_pct",
    "bank_fx_rate", "transparent", "network_coverage", "pickup_method", "corridor",
)

# Annual rollup: group keys, values of the group's first quote, value of its
# last quote, and means.
COST_KEYS = ("year", "sender_code", "receiver_code")
FIRST_COLUMNS = (
    "firm_type", "payment_instrument", "speed", "currency_code", "transparent",
    "network_coverage", "pickup_method", "corridor", "access_point",
)
LAST_COLUMNS = ("access_category",)
MEAN_COLUMNS = (
    "send_amount", "denomination_amount", "fee", "fx_rate", "fx_margin",
    "total_cost_pct", "bank_fx_rate",
)
COST_COLUMNS = (
    "year", "sender_code", "receiver_code", "firm_type", "payment_instrument",
    "speed", "send_amount", "denomination_amount", "currency_code", "fee",
    "fx_rate", "fx_margin", "total_cost_pct", "bank_fx_rate", "transparent",
    "network_coverage", "pickup_method", "corridor", "access_point",
    "access_category", "mobile_share", "multi_access_share",
)

# A well-formed area code: three upper-case letters, then optional digits.
CODE_PATTERN = r"^[A-Z]{3}[0-9]*\z"


def quote_order() -> Column:
    """File order then line order: the earlier survey file sorts first."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def clean_quotes(quotes: DataFrame, groups: DataFrame) -> DataFrame:
    """Typed quotes with year, access category and the two access flags.

    The label table is small (one row per known label), so Spark
    broadcasts it by size and the quotes never shuffle for this join.
    """
    labels = groups.select(F.col("access_point").alias("__label"), F.col("category").alias("__category"))
    joined = quotes.join(labels, quotes["access_point"] == labels["__label"], "left")
    access = F.col("access_point")
    prices = [nan_to_null(F.col(raw)).alias(name) for raw, name in PRICE_COLUMNS.items()]
    typed = joined.select(
        "line_no",
        "file_name",
        year_of_period("period").alias("year"),
        F.col("source_code").alias("sender_code"),
        F.col("destination_code").alias("receiver_code"),
        "firm_type",
        "payment_instrument",
        "access_point",
        F.coalesce(F.col("__category"), access).alias("access_category"),
        membership_flag(access, MOBILE_LABELS).alias("mobile_flag"),
        membership_flag(access, MULTI_ACCESS_LABELS).alias("multi_access_flag"),
        F.col("speed_actual").alias("speed"),
        F.col("cc2_lcu_code").alias("currency_code"),
        *prices,
        "transparent",
        F.col("receiving_network_coverage").alias("network_coverage"),
        "pickup_method",
        "corridor",
    )
    return typed.select(*CLEAN_COLUMNS)


def annual_corridor_costs(clean: DataFrame) -> DataFrame:
    """One row per year and corridor.

    Means ignore NULLs; first and last values follow file then line order
    and keep NULLs. Every aggregate here (avg, min_by, max_by) combines
    partially, so the busiest corridor is reduced map-side before the
    single shuffle on the group keys.
    """
    order = quote_order()
    aggs = [
        *first_values(FIRST_COLUMNS, order),
        *last_values(LAST_COLUMNS, order),
        *[F.avg(c).alias(c) for c in MEAN_COLUMNS],
        F.avg("mobile_flag").alias("mobile_share"),
        F.avg("multi_access_flag").alias("multi_access_share"),
    ]
    return clean.groupBy(*COST_KEYS).agg(*aggs).select(*COST_COLUMNS)


def quote_validation(quotes: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per quote and failed check; quotes stay in the main flow."""
    labels = groups.select(F.col("access_point").alias("__label")).distinct()
    joined = quotes.join(labels, quotes["access_point"] == labels["__label"], "left")
    src, dst = F.col("source_code"), F.col("destination_code")

    def bad_format(code: Column) -> Column:
        return code.isNotNull() & ~code.rlike(CODE_PATTERN)

    price_nan = reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in PRICE_COLUMNS])
    checks = [
        ("bad_period", year_of_period("period").isNull()),
        ("missing_code", src.isNull() | dst.isNull()),
        ("code_format", bad_format(src) | bad_format(dst)),
        ("unlisted_access", F.col("access_point").isNotNull() & F.col("__label").isNull()),
        ("zero_divisor", (F.col("cc2_lcu_amount") == 0) | (F.col("cc2_lcu_fx_rate") == 0)),
        ("nan_value", price_nan),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return joined.select("line_no", F.explode(reasons).alias("reason"))


def _content_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the given columns, equal for rows that group together: NULL
    equals NULL, every NaN is alike and -0.0 equals 0.0. Every value stands
    behind its length, so no two different rows give the same bytes."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    parts = []
    for c in columns:
        value = F.col(c)
        if c in floating:
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_quotes(quotes: DataFrame, folder: str) -> DataFrame:
    """Quotes equal to an earlier one in every column but the line number.

    Each quote travels as its line number and a SHA-256 digest of all other
    columns, which is equal only for equal quotes, so no content is shuffled.
    Most quotes are unique: a grouped count of a 64-bit hash, which costs far
    less than a digest, finds those that can have a copy, and only they go on.
    Among them, the smallest line number of each digest comes from a partial
    aggregate, and the candidates are joined back to it.

    All steps are stored in ``folder``. Spark then knows how few hashes repeat
    before it looks for their quotes, and shuffles no others for it. The last
    join reads two plain tables, which lets adaptive execution split a large
    set of copies over several tasks.
    """
    content = [c for c in quotes.columns if c != "line_no"]
    # Like the digest, the hash takes every NaN as alike and -0.0 as 0.0.
    short = F.xxhash64(*content).alias("short")
    digests = quotes.select("line_no", _content_digest(quotes, content).alias("digest"), short)
    repeated = digests.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("short")
    repeated = write_table(repeated, join_path(folder, "repeated"))
    candidates = digests.join(repeated, "short", "left_semi").select("line_no", "digest")
    candidates = write_table(candidates, join_path(folder, "candidates"))
    firsts = (
        candidates.groupBy("digest")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("copies")
    )
    firsts = write_table(firsts, join_path(folder, "firsts"))
    joined = candidates.join(firsts, "digest")
    return joined.where(F.col("line_no") != F.col("first_line_no")).select("line_no", "first_line_no")


def corridor_cost_trend(costs: DataFrame) -> DataFrame:
    """Per corridor (sender and receiver code) over the annual costs with a
    year and a total cost: the number of such years, their mean total cost, the first
    and last of those years with their costs, and the change between them.
    Corridors priced in fewer than two years have no trend and are left out.

    One grouped aggregate; ``min_by`` and ``max_by`` combine partially, so
    the shuffle carries at most one partial row per corridor and task.
    """
    priced = costs.where(F.col("total_cost_pct").isNotNull() & F.col("year").isNotNull())
    cost, year = F.col("total_cost_pct"), F.col("year")
    trend = priced.groupBy("sender_code", "receiver_code").agg(
        F.count(F.lit(1)).alias("priced_years"),
        F.avg(cost).alias("mean_total_cost_pct"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.min_by(cost, year).alias("first_total_cost_pct"),
        F.max_by(cost, year).alias("last_total_cost_pct"),
    )
    return trend.where(F.col("priced_years") >= 2).select(
        "sender_code",
        "receiver_code",
        F.col("priced_years").cast("long"),
        "first_year",
        "last_year",
        "mean_total_cost_pct",
        "first_total_cost_pct",
        "last_total_cost_pct",
        (F.col("last_total_cost_pct") - F.col("first_total_cost_pct")).alias("change_pct_points"),
    )


def cost_revisions(clean: DataFrame) -> DataFrame:
    """Per survey file, year and corridor: the mean total cost over all quotes
    known before the file and over those known with it, and the change.

    Files arrive in the order of their names. A file without a quote for a
    year and corridor gives no row for it; a mean without a priced quote is
    NULL, and so is the change. The quotes are summed up per file first, so
    the running sums read one row per file, however busy the corridor is.
    """
    cost = F.col("total_cost_pct")
    per_file = clean.groupBy("file_name", *COST_KEYS).agg(
        F.count(F.lit(1)).alias("quotes"), F.count(cost).alias("priced"), F.sum(cost).alias("total")
    )
    arrival = Window.partitionBy(*COST_KEYS).orderBy("file_name")
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)
    after = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def mean(files: WindowSpec) -> Column:
        # The total is NULL, not zero, where no quote has a cost.
        return F.try_divide(F.sum("total").over(files), F.sum("priced").over(files))

    return per_file.select(
        "file_name",
        *COST_KEYS,
        F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"),
        F.sum("quotes").over(after).alias("quotes_after"),
        mean(before).alias("cost_before"),
        mean(after).alias("cost_after"),
    ).withColumn("change", F.col("cost_after") - F.col("cost_before"))


def cost_by_firm_type_trend(clean: DataFrame) -> DataFrame:
    """Per year and kind of provider (firm type): quotes, quotes with a
    total cost, and the unweighted means of total cost percent and FX
    margin. A NULL year or firm type is its own group.

    Shows which kinds of provider carry the change in sending costs. One
    grouped aggregate whose partial buffers are a few numbers, so the
    busiest corridor's quotes are combined before the shuffle.
    """
    return clean.groupBy("year", "firm_type").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("total_cost_pct").alias("priced_quotes"),
        F.avg("total_cost_pct").alias("total_cost_pct"),
        F.avg("fx_margin").alias("fx_margin"),
    )


def corridor_price_dispersion(clean: DataFrame) -> DataFrame:
    """Per year and corridor: how far the quoted total costs spread.

    Over the quotes with a total cost: their number, the lowest and highest
    cost, the mean, the sample standard deviation (NULL below two quotes)
    and the coefficient of variation (standard deviation over mean, NULL
    when either is NULL or the mean is 0). A narrow spread suggests
    providers compete on price in that corridor.

    Every statistic is a partial aggregate of a few numbers, so the busiest
    corridor is reduced map-side like any other before the one shuffle.
    """
    priced = clean.where(F.col("total_cost_pct").isNotNull())
    cost = F.col("total_cost_pct")
    spread = priced.groupBy(*COST_KEYS).agg(
        F.count(F.lit(1)).alias("priced_quotes"),
        F.min(cost).alias("min_total_cost_pct"),
        F.max(cost).alias("max_total_cost_pct"),
        F.avg(cost).alias("mean_total_cost_pct"),
        F.stddev_samp(cost).alias("__sd"),
    )
    sd = F.when(F.col("priced_quotes") >= 2, F.col("__sd"))
    mean = F.col("mean_total_cost_pct")
    return spread.select(
        *COST_KEYS,
        "priced_quotes",
        "min_total_cost_pct",
        "max_total_cost_pct",
        "mean_total_cost_pct",
        sd.alias("sd_total_cost_pct"),
        F.when(mean != 0, sd / mean).alias("cv_total_cost_pct"),
    )


def corridor_cost_quartiles(clean: DataFrame) -> DataFrame:
    """Per year and corridor: the exact 25th, 50th and 75th percentile of
    the quoted total cost (linear interpolation between order statistics),
    over the quotes that have one.

    The busiest corridor holds a large share of all quotes, so the ranks
    come from a distributed rank over range partitions (``group_quantiles``)
    rather than from a per-group percentile that would gather it in one
    task.
    """
    q = group_quantiles(clean, list(COST_KEYS), "total_cost_pct", [0.25, 0.5, 0.75])
    at = {0.25: "p25", 0.5: "median", 0.75: "p75"}
    return q.groupBy(*COST_KEYS).agg(
        *[F.max(F.when(F.col("probability") == p, F.col("quantile"))).alias(f"{name}_total_cost_pct")
          for p, name in at.items()]
    )
