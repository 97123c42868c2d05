"""Repairs of codes and names, on rows made up for the test."""

from flowpanel.plans.repairs import key_repairs


def test_outer_space_and_case_are_repaired_unless_ambiguous(spark):
    lookup = spark.createDataFrame(
        [("Kenya", "KEN"), ("Mali", "MLI"), ("MALI", "MLI")], "receiver_name string, receiver_code string"
    )
    quotes = spark.createDataFrame(
        [(" ken\n", "KEN"), (" ken\n", "K EN"), (None, "MLI")], "source_code string, destination_code string"
    )
    file = "bilateralremittancematrix2017.xlsx"
    cells = spark.createDataFrame(
        [(file, "A", "mali"), (file, None, "kenya"), ("other.xlsx", "A", "kenya"), (file, "A", "KENYA\u00a0\t")],
        "file_name string, sender_code string, receiver_header string",
    )
    rows = {tuple(r) for r in key_repairs(cells, quotes, lookup).collect()}
    assert rows == {
        ("source_code", " ken\n", 2, "KEN"),
        ("destination_code", "K EN", 1, None),
        ("receiver_header", "mali", 1, None),
        ("receiver_header", "KENYA\u00a0\t", 1, "Kenya"),
    }


def test_codes_are_counted_in_one_pass(spark, scratch):
    file = "bilateralremittancematrix2017.xlsx"
    lookup = spark.createDataFrame([("Kenya", "KEN")], "receiver_name string, receiver_code string")
    cells = spark.createDataFrame([(file, "A", None)], "file_name string, sender_code string, receiver_header string")
    codes = [("ken", None), ("ken", "ken"), (None, None), ("", "KEN")]
    spark.createDataFrame(codes, "source_code string, destination_code string").write.parquet(f"{scratch}/quotes")
    repairs = key_repairs(cells, spark.read.parquet(f"{scratch}/quotes"), lookup)
    assert {tuple(r) for r in repairs.collect()} == {
        ("source_code", "ken", 2, "KEN"), ("destination_code", "ken", 1, "KEN"), ("source_code", "", 1, None),
    }
    assert repairs._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
