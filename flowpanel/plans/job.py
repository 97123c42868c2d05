"""The whole study as one job.

Ingests the raw tables, stores the intermediate tables and the panel
(partitioned by year), then computes and stores the reports, profiles and
the six models from the stored panel, so each output starts from stored
files instead of recomputing the panel's five joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpanel.operators.panel_stats import panel_dimensions, panel_index_audit
from flowpanel.operators.profiling import describe_numeric, missing_profile
from flowpanel.plans import matrices as mat
from flowpanel.plans import models as mod
from flowpanel.plans import panel as pan
from flowpanel.plans import quotes as quo
from flowpanel.plans import reports as rep
from flowpanel.plans.study import Study
from flowpanel.session import join_path
from flowpanel.sources.sinks import write_table, write_tables

SUMMARY_SCHEMA = "output string, path string, rows bigint"


def run_study(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run every step into ``folder``; returns (output, path, rows) per
    stored output."""
    study = Study(spark, data_dir)
    outputs: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        stored = write_table(df, join_path(folder, name), partition_by=partition_by)
        outputs[name] = stored
        return stored

    def store_all(items: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store independent outputs as concurrent jobs."""
        stored = write_tables({name: (df, join_path(folder, name)) for name, df in items.items()})
        outputs.update(stored)
        return stored

    ingested = store_all({
        "edges": study.edges,
        "matrix_cell_audit": mat.matrix_cell_audit(study.cells),
        "quotes": study.clean_quotes,
        "quote_quarantine": quo.quote_validation(study.quotes, study.access_groups),
        "flows": study.flows,
        "stock": study.stock,
        "indicators": study.indicators,
    })
    costs = store("annual_costs", quo.annual_corridor_costs(ingested["quotes"]))
    marked = pan.regional_panel(
        ingested["flows"], ingested["stock"], ingested["indicators"], costs, study.region,
        keep_cost_marker=True,
    )
    stored_marked = write_table(marked, join_path(folder, "panel_marked"), partition_by=["year"])
    panel = stored_marked.select(*pan.PANEL_COLUMNS)
    outputs["panel"] = panel

    store_all({
        "cost_coverage": pan.cost_coverage(stored_marked),
        "received_by_origin": rep.received_by_origin_by_year(panel),
        "received_share_of_gdp": rep.received_share_of_gdp_by_year(panel),
        "inflow_trend": rep.inflow_trend(panel),
        "mobile_share_trend": rep.mobile_share_trend(panel),
        "cost_by_access_trend": rep.cost_by_access_trend(panel),
        "main_source": rep.main_source_by_year(panel),
        "missing_profile": missing_profile(panel),
        "describe_numeric": describe_numeric(panel),
    })

    model_panel = store("model_panel", pan.model_panel(panel))
    fits = mod.fit_models(model_panel, list(mod.MODELS), require_df=False)
    store_all({
        "panel_index_audit": panel_index_audit(model_panel, "corridor_id", "year"),
        "panel_dimensions": panel_dimensions(model_panel, "corridor_id", "year"),
        **{name: fit.coefficients(spark) for name, fit in fits.items()},
        "model_fit_summary": mod.fit_summary(spark, list(fits.values())),
        "compare_models_basic": mod.compare_models(spark, [fits[n] for n in mod.BASIC_MODELS]),
        "compare_models_controls": mod.compare_models(
            spark, [fits[n] for n in mod.CONTROL_MODELS]
        ),
    })

    rows = [(name, join_path(folder, name), df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
