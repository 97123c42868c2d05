"""The whole study as one job, and the report sink."""

import os

from compare import duckdb_rows
from flowpanel.plans.job import run_study
from flowpanel.plans.duckdb_sql import job_sql
import pytest

from flowpanel.sources.sinks import write_report, write_table, write_tables


def count_sql(data_dir, name):
    _, rows = duckdb_rows(data_dir, f"{job_sql(name)}")
    return len(rows)


def test_run_study_stores_every_output(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    summary = {r["output"]: r for r in run_study(spark, data_dir, os.path.join(scratch, "study")).collect()}
    for name in ("edges", "panel", "annual_costs", "model_fit_summary", "compare_models_basic",
                 "compare_models_controls", "missing_profile", "describe_numeric"):
        assert name in summary
        assert os.path.isdir(summary[name]["path"]) or name == "panel"
    assert summary["panel"]["rows"] == count_sql(data_dir, "regional_panel")
    assert summary["annual_costs"]["rows"] == count_sql(data_dir, "annual_corridor_costs")
    assert summary["edges"]["rows"] == count_sql(data_dir, "matrix_cells_to_edges")
    assert summary["missing_profile"]["rows"] == 47
    assert summary["model_fit_summary"]["rows"] == 6


def test_write_report_round_trip(spark, scratch):
    df = spark.createDataFrame([("Kenya", 1.5), ("Togo", None)], "receiver_name string, share double")
    path = os.path.join(scratch, "report")
    write_report(df, path)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_write_tables_concurrently(spark, scratch):
    frames = {
        f"t{i}": spark.range(100 * (i + 1)).selectExpr("id", f"id * {i} AS v")
        for i in range(5)
    }
    stored = write_tables({name: (df, os.path.join(scratch, name)) for name, df in frames.items()})
    assert list(stored) == list(frames)
    for name, df in frames.items():
        assert sorted(stored[name].collect()) == sorted(df.collect())
    # A table whose folder exists already is not overwritten; the error surfaces.
    taken = os.path.join(scratch, "taken")
    write_table(frames["t0"], taken)
    with pytest.raises(Exception):
        write_tables({"ok": (frames["t1"], os.path.join(scratch, "ok")), "taken": (frames["t2"], taken)})
