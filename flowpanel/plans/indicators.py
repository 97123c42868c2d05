"""Development indicators: from one row per country and series, wide by
year, to one row per country and year with nine indicator columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.operators.reshape import pivot_unique

# The nine indicator series the study uses, as named in the indicator table,
# with the column name each gets.
KEPT_INDICATORS = {
    "GDP growth (annual %)": "gdp_growth",
    "Domestic credit to private sector (% of GDP)": "credit_to_gdp",
    "Official exchange rate (LCU per US$, period average)": "official_fx_rate",
    "Real effective exchange rate index (2010 = 100)": "reer",
    "Account ownership at a financial institution or with a mobile-money-service provider (% of population ages 15+)": "account_ownership",
    "Inflation, consumer prices (annual %)": "inflation",
    "Deposit interest rate (%)": "interest_rate",
    "Population, total": "population",
    "GDP (current US$)": "gdp",
}
INDICATOR_COLUMNS = tuple(KEPT_INDICATORS.values())

# Years kept: the study starts in 2000; the table's year columns end in 2019.
FIRST_YEAR = 2000
YEAR_COLUMN_PREFIX = "yr_"


def year_columns(rows: DataFrame, first_year: int = FIRST_YEAR) -> list[str]:
    """The ``yr_<year>`` columns from ``first_year`` on, in year order."""
    found = []
    for name in rows.columns:
        if name.startswith(YEAR_COLUMN_PREFIX) and name[len(YEAR_COLUMN_PREFIX):].isdigit():
            year = int(name[len(YEAR_COLUMN_PREFIX):])
            if year >= first_year:
                found.append((year, name))
    return [name for _, name in sorted(found)]


def kept_indicator_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("indicator_name").isin(list(KEPT_INDICATORS)))


def indicator_rows_long(rows: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """One row per kept series row and year, NULL values kept.

    ``unpivot`` keeps NULL cells (SQL ``UNPIVOT`` would drop them). The
    indicator filter runs before the unpivot and reaches the Parquet scan.
    """
    years = year_columns(rows, first_year)
    longer = kept_indicator_rows(rows).unpivot(
        ["country_name", "country_code", "indicator_name"], years, "year_column", "value"
    )
    return longer.select(
        "country_name",
        "country_code",
        "indicator_name",
        F.substring(F.col("year_column"), len(YEAR_COLUMN_PREFIX) + 1, 4).cast("int").alias("year"),
        F.col("value").cast("double").alias("value"),
    )


def country_indicators(rows: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """One row per country and year with the nine indicators.

    Every country with a kept series gets every year, even when all nine
    values are NULL. Identical repeated series count once; two different
    values for one country, year and indicator raise an error.
    """
    longer = indicator_rows_long(rows, first_year)
    wide = pivot_unique(
        longer,
        ["country_name", "country_code", "year"],
        "indicator_name",
        "value",
        KEPT_INDICATORS,
        what="indicator value",
    )
    return wide.select("country_name", "country_code", "year", *INDICATOR_COLUMNS)


def indicator_key_audit(rows: DataFrame) -> DataFrame:
    """Country code and indicator name pairs that occur in two or more rows,
    with how many distinct rows they hold (above 1 is a conflict).

    Distinct rows are counted by first removing exact copies (NULL equal to
    NULL, as ``distinct`` does) and then counting per key, so both steps are
    ordinary partial aggregates.
    """
    keys = ["country_code", "indicator_name"]
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("__copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
        .select("country_code", "indicator_name", F.col("rows").cast("long"), "distinct_rows")
    )
