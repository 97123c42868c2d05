"""One job per study output, each a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables as
``<name>.parquet``. Jobs that store tables write them into a fresh folder
under the session's storage root (``spark.checkpoint.dir``) and return the
stored table, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpanel.functions.columns import corridor_id
from flowpanel.operators.panel_stats import panel_dimensions as _panel_dimensions
from flowpanel.operators.panel_stats import panel_index_audit as _panel_index_audit
from flowpanel.operators.profiling import (
    describe_numeric,
    describe_numeric_by,
    missing_profile,
    numeric_columns,
)
from flowpanel.plans import cost_cube as cube
from flowpanel.plans import cost_drivers as drivers
from flowpanel.plans import dependence, firm_names, flow_costs
from flowpanel.plans import expected_flows as expected
from flowpanel.plans import incremental as inc
from flowpanel.plans import indicators as ind
from flowpanel.plans import matrices as mat
from flowpanel.plans import model_checks
from flowpanel.plans import models as mod
from flowpanel.plans import panel as pan
from flowpanel.plans import quarterly
from flowpanel.plans import quotes as quo
from flowpanel.plans import repairs
from flowpanel.plans import reports as rep
from flowpanel.plans.repaired_study import OriginalStudy, RepairedStudy
from flowpanel.plans.repaired_study import study_repaired as _study_repaired
from flowpanel.plans.study import Study
from flowpanel.session import join_path, new_run_folder, storage_root
from flowpanel.sources.sinks import write_table, write_tables
from flowpanel.streaming import price_alerts as alerts
from flowpanel.streaming import quote_rollup


def _materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the storage root."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


# --- matrices ---------------------------------------------------------------

def matrix_cells_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix cell with a sender code as a typed edge; stores the edges."""
    folder = new_run_folder(spark, "edges")
    return write_table(Study(spark, data_dir).edges, join_path(folder, "edges"))


def matrix_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, counts of numeric, token, NULL and unreadable cells."""
    return mat.matrix_cell_audit(Study(spark, data_dir).cells)


def receiver_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver name to code, from the 2017 remittance matrix's senders."""
    return Study(spark, data_dir).lookup


def remittance_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four yearly remittance matrices as flows with receiver codes."""
    return Study(spark, data_dir).flows


def migrant_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two migration matrices as stock rows (2013 stands for 2014)."""
    return Study(spark, data_dir).stock


def unmatched_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver headers without a code, whose flows leave the panel."""
    return mat.unmatched_receivers(Study(spark, data_dir).flows)


def lookup_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver names the lookup maps to several codes."""
    return mat.lookup_name_conflicts(Study(spark, data_dir).lookup)


# --- indicators -------------------------------------------------------------

def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year from 2000 with the nine indicators."""
    return Study(spark, data_dir).indicators


def indicator_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and indicator pairs written in more than one row."""
    return ind.indicator_key_audit(Study(spark, data_dir).indicator_rows)


def indicator_rows_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept indicators, one row per country, indicator and year."""
    return ind.indicator_rows_long(Study(spark, data_dir).indicator_rows)


# --- quotes -----------------------------------------------------------------

def price_quotes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quotes with year, access category and flags; stores them."""
    folder = new_run_folder(spark, "quotes")
    return write_table(Study(spark, data_dir).clean_quotes, join_path(folder, "quotes"))


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes failing a check, once per reason; stores the quarantine table."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "quarantine")
    return write_table(
        quo.quote_validation(study.quotes, study.access_groups), join_path(folder, "quarantine")
    )


def duplicate_quotes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes repeated under a later line number, with the first line."""
    return quo.duplicate_quotes(Study(spark, data_dir).quotes, new_run_folder(spark, "duplicate-quotes"))


def annual_corridor_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes rolled up to corridor and year; stores the annual costs."""
    folder = new_run_folder(spark, "annual-costs")
    return write_table(Study(spark, data_dir).costs, join_path(folder, "annual_costs"))


def cost_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each survey file changes the annual corridor costs known before it."""
    return quo.cost_revisions(Study(spark, data_dir).clean_quotes)


def cheapest_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corridor, quarter and amount: the cheapest firms against the average."""
    return quarterly.cheapest_firms(Study(spark, data_dir).quotes)


def matched_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly cost index over services priced in two quarters in a row."""
    return quarterly.matched_cost_index(Study(spark, data_dir).quotes)


def corridor_cost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long corridors stay dearer or cheaper than the others."""
    return quarterly.corridor_cost_spells(Study(spark, data_dir).quotes)


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and mean cost by year, origin, access and firm type, with all subtotals."""
    study = Study(spark, data_dir)
    return cube.cost_cube(study.clean_quotes, study.region)


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that make a service dearer than others in the same corridor, year and amount."""
    return drivers.cost_drivers(Study(spark, data_dir).clean_quotes)


def firm_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm names that are probably spellings of one another."""
    return firm_names.firm_name_variants(Study(spark, data_dir).quotes)


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs for codes and names that match nothing; stores them."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "key-repairs")
    return write_table(
        repairs.key_repairs(study.cells, study.quotes, study.lookup), join_path(folder, "repairs")
    )


def study_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's results on repaired tables beside the original ones; stores both panels."""
    folder = new_run_folder(spark, "study-repaired")
    original = OriginalStudy(spark, data_dir)
    studies = {"original": original, "repaired": RepairedStudy(spark, data_dir, original)}
    panels = write_tables({name: (study.panel(), join_path(folder, name)) for name, study in studies.items()})
    return _study_repaired(panels["original"], panels["repaired"])


def remittance_cost_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and year: what senders paid, weighted by the money sent."""
    study = Study(spark, data_dir)
    return flow_costs.remittance_cost_burden(study.flows, study.costs, study.region)


def latest_known_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regional flow with the latest transfer cost known by its year."""
    study = Study(spark, data_dir)
    return flow_costs.latest_known_costs(study.flows, study.costs, study.region)


def expected_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridors that send more or less than migrant numbers and totals suggest."""
    study = Study(spark, data_dir)
    return expected.expected_flows(study.flows, study.stock, study.region)


def sender_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far countries' inflows depend on each sender, per year."""
    return dependence.sender_importance(_materialized(Study(spark, data_dir).flows))


def panel_filled_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional flows with stock and ownership filled between survey years."""
    study = Study(spark, data_dir)
    return flow_costs.panel_filled_years(study.flows, study.stock, study.indicators, study.region)


# --- panel ------------------------------------------------------------------

def build_and_store_panel(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Store flows, stock, indicators and annual costs, then the panel built
    from the stored tables, partitioned by year. Returns the stored tables."""
    study = Study(spark, data_dir)
    inputs = {"flows": study.flows, "stock": study.stock, "indicators": study.indicators,
              "annual_costs": study.costs}
    stored = write_tables({name: (df, join_path(folder, name)) for name, df in inputs.items()})
    panel = pan.regional_panel(
        stored["flows"], stored["stock"], stored["indicators"], stored["annual_costs"], study.region
    )
    stored_panel = write_table(panel, join_path(folder, "panel"), partition_by=["year"])
    if len(stored_panel.columns) != len(pan.PANEL_COLUMNS):
        raise RuntimeError(
            f"the panel has {len(stored_panel.columns)} columns, expected {len(pan.PANEL_COLUMNS)}"
        )
    stored["panel"] = stored_panel
    return stored


def regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corridor-year panel of the region, stored partitioned by year."""
    folder = new_run_folder(spark, "panel")
    return build_and_store_panel(spark, data_dir, folder)["panel"]


def model_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with fee ratio, FX premium and corridor id."""
    return Study(spark, data_dir).model_panel


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per year and origin with and without annual costs."""
    return pan.cost_coverage(Study(spark, data_dir).panel(keep_cost_marker=True))


# --- reports ----------------------------------------------------------------

def received_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 inflow per receiver and origin, strict about missing amounts."""
    return rep.received_by_origin(Study(spark, data_dir).panel_without_costs)


def received_by_origin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow per receiver and origin for every year, ranked per year."""
    return rep.received_by_origin_by_year(Study(spark, data_dir).panel_without_costs)


def received_share_of_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 inflow as a share of receiver GDP, per receiver and origin."""
    return rep.received_share_of_gdp(Study(spark, data_dir).panel_without_costs)


def received_share_of_gdp_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow as a share of receiver GDP for every year."""
    return rep.received_share_of_gdp_by_year(Study(spark, data_dir).panel_without_costs)


def inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total inflow per origin and year."""
    return rep.inflow_trend(Study(spark, data_dir).panel_without_costs)


def mobile_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mobile-only quote share per year and origin."""
    return rep.mobile_share_trend(Study(spark, data_dir).panel())


def cost_by_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total cost per access category and year."""
    return rep.cost_by_access_trend(Study(spark, data_dir).panel())


def cost_by_origin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total cost and FX margin per origin and year."""
    return rep.cost_by_origin_trend(Study(spark, data_dir).panel())


def cost_by_firm_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and mean costs per year and kind of provider."""
    return quo.cost_by_firm_type_trend(Study(spark, data_dir).clean_quotes)


def corridor_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of quoted total costs per corridor and year."""
    return quo.corridor_price_dispersion(Study(spark, data_dir).clean_quotes)


def corridor_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of quoted total cost per corridor and year."""
    return quo.corridor_cost_quartiles(Study(spark, data_dir).clean_quotes)


def corridor_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total cost per corridor and its change from the first to the
    last priced year."""
    return quo.corridor_cost_trend(Study(spark, data_dir).costs)


def main_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 inflow from each origin per receiver and the larger origin."""
    return rep.main_source(Study(spark, data_dir).panel_without_costs)


def main_source_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main source table for every panel year."""
    return rep.main_source_by_year(Study(spark, data_dir).panel_without_costs)


# --- profiles ---------------------------------------------------------------

def panel_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every panel column, worst first; stores the profile."""
    folder = new_run_folder(spark, "missing-profile")
    profile = missing_profile(Study(spark, data_dir).panel())
    return write_table(profile, join_path(folder, "missing_profile"))


def quotes_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every raw price quote column."""
    return missing_profile(Study(spark, data_dir).quotes)


def _numeric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric panel columns, computed once and stored."""
    panel = Study(spark, data_dir).panel()
    return write_table(
        panel.select(*numeric_columns(panel)), join_path(new_run_folder(spark, "numeric-panel"), "panel")
    )


def panel_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric panel columns; stores them."""
    folder = new_run_folder(spark, "describe")
    stats = describe_numeric(_numeric_panel(spark, data_dir))
    return write_table(stats, join_path(folder, "describe_numeric"))


def panel_describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics with approximate quartiles."""
    return describe_numeric(Study(spark, data_dir).panel(), approx=True)


def panel_describe_numeric_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric panel columns per panel year,
    to see whether prices and flows drift over the period; stores them."""
    folder = new_run_folder(spark, "describe-by-year")
    stats = describe_numeric_by(_numeric_panel(spark, data_dir), "year")
    return write_table(stats, join_path(folder, "describe_numeric_by_year"))


def _corridor_years(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = Study(spark, data_dir).panel_without_costs
    return panel.select(corridor_id("sender_code", "receiver_code").alias("corridor_id"), "year")


def panel_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor-year pairs that repeat or have a NULL part."""
    return _panel_index_audit(_corridor_years(spark, data_dir), "corridor_id", "year")


def panel_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, periods per entity, rows, years and balance of the panel."""
    return _panel_dimensions(_corridor_years(spark, data_dir), "corridor_id", "year")


# --- models -----------------------------------------------------------------

def _model_panel_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model panel's model columns, computed once and checkpointed, so
    the fits do not rerun the panel's joins."""
    return _materialized(Study(spark, data_dir).model_panel.select(*mod.MODEL_INPUT_COLUMNS))


def _fit(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return mod.fit_model(_model_panel_once(spark, data_dir), name).coefficients(spark)


def model_fee_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed effects: fee ratio, FX margin and the base regressors."""
    return _fit(spark, data_dir, "model_fee_margin")


def model_fee_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed effects: fee ratio, FX premium and the base regressors."""
    return _fit(spark, data_dir, "model_fee_premium")


def model_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed effects: total cost and the base regressors."""
    return _fit(spark, data_dir, "model_total_cost")


def model_fee_margin_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee and margin model with access dummies and macro controls."""
    return _fit(spark, data_dir, "model_fee_margin_controls")


def model_fee_premium_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee and premium model with access dummies and macro controls."""
    return _fit(spark, data_dir, "model_fee_premium_controls")


def model_total_cost_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total cost model with access dummies and macro controls."""
    return _fit(spark, data_dir, "model_total_cost_controls")


def model_fee_margin_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee and margin model fitted separately for senders inside and
    outside the region, over one checkpoint of the model panel's columns."""
    panel = _materialized(
        Study(spark, data_dir).model_panel.select(*mod.MODEL_INPUT_COLUMNS, mod.ORIGIN)
    )
    return mod.by_origin_table(spark, mod.fit_by_origin(panel, "model_fee_margin"))


def model_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic models with corridor-clustered errors and with year effects."""
    return mod.robustness(_model_panel_once(spark, data_dir))


def model_leave_out_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic models without each receiving country in turn, to see
    whether one country drives the result."""
    panel = _materialized(
        Study(spark, data_dir).model_panel.select(*mod.MODEL_INPUT_COLUMNS, "receiver_code")
    )
    return mod.leave_out_receivers(panel)


def model_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic models refitted on unlogged amounts, since taking the log of
    one plus the amount can distort estimates."""
    return model_checks.poisson_models(_model_panel_once(spark, data_dir))


def model_crossed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic models with sender-year and receiver-year effects, so that
    nothing that happens in one country can pass for an effect of costs."""
    panel = Study(spark, data_dir).model_panel.select(*mod.MODEL_INPUT_COLUMNS, "sender_code", "receiver_code")
    return model_checks.crossed_effect_models(_materialized(panel))


def model_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic models with intervals from redrawn corridors, as a check on
    the errors that formulas give."""
    return model_checks.bootstrap_models(_model_panel_once(spark, data_dir))


def model_specification_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the basic models need corridor effects, year effects or
    separate slopes by origin."""
    panel = Study(spark, data_dir).model_panel.select(*mod.MODEL_INPUT_COLUMNS, mod.ORIGIN)
    return model_checks.specification_tests(_materialized(panel))


def model_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of all six models over one materialised model panel.

    A model whose sample leaves no residual degrees of freedom is still
    listed, with the statistics that need them left empty.
    """
    panel = _model_panel_once(spark, data_dir)
    fits = mod.fit_models(panel, list(mod.MODELS), require_df=False)
    return mod.fit_summary(spark, list(fits.values()))


def model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel rows each model uses."""
    return mod.model_samples(Study(spark, data_dir).model_panel)


def model_within_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor-demeaned response and terms of the fee and margin model.

    The model columns are checkpointed first, since the corridor means and
    the rows they are subtracted from both read them.
    """
    return mod.model_within_frame(_model_panel_once(spark, data_dir))


def _compare(spark: SparkSession, data_dir: str, names: tuple[str, ...], job: str) -> DataFrame:
    panel = _model_panel_once(spark, data_dir)
    fits = mod.fit_models(panel, names, require_df=False)
    table = mod.compare_models(spark, [fits[n] for n in names])
    return write_table(table, join_path(new_run_folder(spark, job), "comparison"))


def compare_models_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models without controls side by side; stores the table."""
    return _compare(spark, data_dir, mod.BASIC_MODELS, "compare-basic")


def compare_models_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models with controls side by side; stores the table."""
    return _compare(spark, data_dir, mod.CONTROL_MODELS, "compare-controls")


# --- incremental and streaming ---------------------------------------------

def annual_costs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each survey file in file order as a batch to a new cost store."""
    study = Study(spark, data_dir)
    store = inc.AnnualCostStore(spark, join_path(new_run_folder(spark, "cost-store"), "store"))
    for batch in inc.batches_by_file(study.quotes):
        store.apply(batch, study.access_groups)
    return store.current()


def matrix_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every workbook not yet in a new edge store; returns the store."""
    store = inc.EdgeStore(spark, join_path(new_run_folder(spark, "edge-store"), "store"))
    store.load(Study(spark, data_dir).cells)
    return store.current()


def panel_refresh_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a new panel store up to date: every year whose inputs differ from
    what is stored is rebuilt, here all of them; returns the stored panel."""
    study = Study(spark, data_dir)
    store = inc.PanelStore(spark, join_path(new_run_folder(spark, "panel-store"), "store"))
    store.refresh(study)
    return store.current(study.panel().schema)


def quote_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual costs maintained from the price quotes read as a stream."""
    folder = new_run_folder(spark, "quote-stream")
    study = Study(spark, data_dir)
    rollup = quote_rollup.QuoteStreamRollup(spark, folder, study.access_groups)
    rollup.run(quote_rollup.quote_stream(spark, study.quotes.schema, data_dir))
    return rollup.current()


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer services that became clearly dearer, from the quotes read as a stream."""
    study = Study(spark, data_dir)
    stream = alerts.PriceAlertStream(spark, new_run_folder(spark, "price-alerts"))
    stream.run(quote_rollup.quote_stream(spark, study.quotes.schema, data_dir))
    return stream.alerts()


# --- whole study ------------------------------------------------------------

def flow_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study; returns one row per stored output with its path
    and row count."""
    from flowpanel.plans.job import run_study

    return run_study(spark, data_dir, new_run_folder(spark, "study"))
