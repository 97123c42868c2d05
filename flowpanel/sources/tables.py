"""Readers of the study's raw tables, stored as Parquet in one folder.

Each table is ``<data_dir>/<name>.parquet``. Reads are lazy, so filters and
column selections of later steps reach the Parquet scan. Tables are read with
their declared schema: the reader then neither opens file footers to infer one
nor lets a stray file change a column's type. Only the indicators, which gain
a column every year, take their columns from the files, from all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATRIX_CELLS = "matrix_cells"
INDICATOR_ROWS = "indicator_rows"
PRICE_QUOTES = "price_quotes"
REGION_MEMBERS = "region_members"
ACCESS_POINT_GROUPS = "access_point_groups"

SCHEMAS = {
    MATRIX_CELLS: (
        "file_name string, sheet_row bigint, sheet_col int, sender_name string, "
        "sender_code string, receiver_header string, cell_text string"
    ),
    PRICE_QUOTES: (
        "line_no bigint, file_name string, period string, source_code string, source_name string, "
        "destination_code string, destination_name string, firm_name string, firm_type string, "
        "payment_instrument string, access_point string, speed_actual string, "
        "cc2_lcu_amount double, cc2_denomination_amount double, cc2_lcu_code string, "
        "cc2_lcu_fee double, cc2_lcu_fx_rate double, cc2_fx_margin double, "
        "cc2_total_cost_pct double, inter_lcu_bank_fx double, transparent string, "
        "receiving_network_coverage string, pickup_method string, corridor string"
    ),
    REGION_MEMBERS: "country_code string, region_name string",
    ACCESS_POINT_GROUPS: "access_point string, category string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    return reader.parquet(table_path(data_dir, name))


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell of a bilateral matrix workbook per row, in long form."""
    return read_table(spark, data_dir, MATRIX_CELLS)


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One development indicator series of one country, wide by year."""
    return read_table(spark, data_dir, INDICATOR_ROWS)


def price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quoted transfer service in one quarter, with file and line."""
    return read_table(spark, data_dir, PRICE_QUOTES)


def region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving countries of the study region."""
    return read_table(spark, data_dir, REGION_MEMBERS)


def access_point_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known access point labels and their category."""
    return read_table(spark, data_dir, ACCESS_POINT_GROUPS)
