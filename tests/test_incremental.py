"""Incremental stores and the streaming rollup: reruns, stops and restarts
give the same tables as the one-shot jobs."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from flowpanel import jobs
from flowpanel.plans import incremental as inc
from flowpanel.plans import matrices as mat
from flowpanel.plans import quotes as quo
from flowpanel.plans.study import Study
from flowpanel.sources import tables
from flowpanel.streaming.quote_rollup import QuoteStreamRollup, quote_stream
from tests_support import quote_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_edge_store_loads_each_file_once(spark, small_dir, scratch):
    cells = tables.matrix_cells(spark, small_dir)
    files = sorted(r[0] for r in cells.select("file_name").distinct().collect())
    store = inc.EdgeStore(spark, os.path.join(scratch, "edges"))
    assert store.load(cells.where(F.col("file_name").isin(files[:2]))) == files[:2]
    # A stop in the middle of a load leaves an unrecorded folder behind.
    stray = os.path.join(scratch, "edges", "edges", uuid.uuid4().hex)
    mat.matrix_edges(cells.where(F.col("file_name") == files[2])).write.partitionBy("file_name").parquet(stray)
    assert store.load(cells) == files[2:]
    assert store.load(cells) == []
    expected = rows_of(mat.matrix_edges(cells))
    assert diff_rows(rows_of(store.current()), expected) is None


def test_cost_store_upsert_equals_full_rollup(spark, small_dir, scratch):
    study = Study(spark, small_dir)
    store = inc.AnnualCostStore(spark, os.path.join(scratch, "costs"))
    batches = inc.batches_by_file(study.quotes)
    assert len(batches) == 2
    assert store.apply(batches[0], study.access_groups)
    first_only = rows_of(quo.annual_corridor_costs(quo.clean_quotes(batches[0][1], study.access_groups)))
    assert diff_rows(rows_of(store.current()), first_only) is None
    assert store.apply(batches[1], study.access_groups)
    assert not store.apply(batches[1], study.access_groups)
    assert diff_rows(rows_of(store.current()), rows_of(study.costs)) is None


def test_cost_store_resumes_after_stop(spark, small_dir, scratch):
    study = Study(spark, small_dir)
    store = inc.AnnualCostStore(spark, os.path.join(scratch, "costs"))
    batches = inc.batches_by_file(study.quotes)
    store.apply(batches[0], study.access_groups)
    # The stopped attempt wrote its quotes but never reached the ledger.
    store.quotes.write(quo.clean_quotes(batches[1][1], study.access_groups), "stopped")
    store.apply(batches[1], study.access_groups)
    assert diff_rows(rows_of(store.current()), rows_of(study.costs)) is None


def test_cost_store_takes_any_number_of_files(spark, small_dir, scratch):
    """Four files: the first has no valid period, one attempt at the third stops midway."""
    study = Study(spark, small_dir)
    part = F.pmod(F.col("line_no"), F.lit(3)).cast("string")
    quotes = study.quotes.where("line_no % 5 = 0").withColumn("file_name", F.concat(F.lit("survey_"), part))
    undated = quotes.where("line_no % 7 = 0").withColumns({"file_name": F.lit("a"), "period": F.lit("unknown")})
    quotes = quotes.unionAll(undated.withColumn("line_no", -F.col("line_no") - 1))
    store = inc.AnnualCostStore(spark, os.path.join(scratch, "costs"))
    batches = inc.batches_by_file(quotes)
    assert [name for name, _ in batches] == ["a", "survey_0", "survey_1", "survey_2"]
    for name, rows in batches:
        if name == "survey_1":
            store.quotes.write(quo.clean_quotes(rows, study.access_groups), "stopped")
        assert store.apply((name, rows), study.access_groups)
    expected = quo.annual_corridor_costs(quo.clean_quotes(quotes, study.access_groups))
    assert diff_rows(rows_of(store.current()), rows_of(expected)) is None


def test_cost_store_rewrites_only_touched_years(spark, small_dir, scratch):
    study = Study(spark, small_dir)
    store = inc.AnnualCostStore(spark, os.path.join(scratch, "costs"))
    of_2015 = F.col("period").startswith("2015")
    store.apply(("all others", study.quotes.where(~of_2015)), study.access_groups)
    store.apply(("2015", study.quotes.where(of_2015)), study.access_groups)
    # Malformed periods have no year and are kept under None.
    assert set(store.ledger.rows()[-1]["years"]) - {None} == {2015}
    assert diff_rows(rows_of(store.current()), rows_of(study.costs)) is None


def write_inputs(spark, source_dir, target_dir, change):
    """Copy the five raw tables, the matrix cells after ``change``."""
    for name in ("matrix_cells", "indicator_rows", "price_quotes", "region_members", "access_point_groups"):
        df = tables.read_table(spark, source_dir, name)
        (change(df) if name == "matrix_cells" else df).write.parquet(tables.table_path(target_dir, name))


def test_panel_refresh_finds_the_changed_years(spark, small_dir, scratch):
    def flows_of(year):
        return F.col("file_name").startswith(f"{mat.REMITTANCE_PREFIX}{year}")

    doubled = F.when(flows_of(2016), (mat.parse_decimal("cell_text") * 2).cast("string")).otherwise(F.col("cell_text"))
    changes = {
        "old": lambda cells: cells,
        "doubled": lambda cells: cells.withColumn("cell_text", doubled),
        "emptied": lambda cells: cells.where(~flows_of(2016)),
        "undated": lambda cells: cells.where(~flows_of(2016)).unionAll(cells.where(flows_of(2015)).withColumn(
            "file_name", F.lit(f"{mat.REMITTANCE_PREFIX}draft.xlsx"))),
    }
    expected = {"old": {2014, 2015, 2016, 2017}, "undated": {None}}
    store = inc.PanelStore(spark, os.path.join(scratch, "panel"))
    for name, change in changes.items():
        folder = os.path.join(scratch, name)
        write_inputs(spark, small_dir, folder, change)
        study = Study(spark, folder)
        assert set(store.refresh(study)) == expected.get(name, {2016})
        panel = study.panel()
        assert diff_rows(rows_of(store.current(panel.schema)), rows_of(panel)) is None
        assert store.refresh(study) == []


@pytest.mark.parametrize("job", [
    "inflow_trend", "received_by_origin", "received_by_origin_by_year", "received_share_of_gdp",
    "received_share_of_gdp_by_year", "main_source", "main_source_by_year", "panel_index_audit",
])
def test_jobs_without_costs_read_no_quotes(spark, small_dir, job):
    files = getattr(jobs, job)(spark, small_dir).inputFiles()
    assert files and not any("price_quotes" in f for f in files)


def test_stream_rollup_with_restart_counts_each_quote_once(spark, small_dir, scratch):
    study = Study(spark, small_dir)
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(landing, "price_quotes.parquet")
    batches = inc.batches_by_file(study.quotes)
    batches[0][1].coalesce(1).write.mode("append").parquet(folder)
    rollup = QuoteStreamRollup(spark, os.path.join(scratch, "stream"), study.access_groups)
    rollup.run(quote_stream(spark, study.quotes.schema, landing))
    first_only = rows_of(quo.annual_corridor_costs(quo.clean_quotes(batches[0][1], study.access_groups)))
    assert diff_rows(rows_of(rollup.current()), first_only) is None

    # Restart from the checkpoint after the later file (with late quotes) lands.
    batches[1][1].coalesce(1).write.mode("append").parquet(folder)
    restarted = QuoteStreamRollup(spark, os.path.join(scratch, "stream"), study.access_groups)
    restarted.run(quote_stream(spark, study.quotes.schema, landing))
    assert diff_rows(rows_of(restarted.current()), rows_of(study.costs)) is None
    restarted.run(quote_stream(spark, study.quotes.schema, landing))
    assert diff_rows(rows_of(restarted.current()), rows_of(study.costs)) is None


def test_many_small_files_share_a_micro_batch(spark, scratch):
    """The number of micro-batches follows the bytes that arrived, not the number of files."""
    quotes = quote_rows(spark, [{"line_no": i, "cost": float(i)} for i in range(12)])
    quotes.repartition(6).write.parquet(os.path.join(scratch, "price_quotes.parquet"))
    groups = spark.createDataFrame([("Agent", "Others")], "access_point string, category string")
    batches = {}
    for name, limit in {"one": {}, "several": {"batch_bytes": 1}}.items():
        rollup = QuoteStreamRollup(spark, os.path.join(scratch, name), groups)
        rollup.run(quote_stream(spark, quotes.schema, scratch, **limit))
        assert [r.total_cost_pct for r in rollup.current().collect()] == [5.5]
        batches[name] = spark.read.parquet(rollup.ledger).count()
    assert batches["one"] == 1 < batches["several"]
