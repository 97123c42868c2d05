"""The study's tables as plans over the raw tables of one folder.

``Study`` reads the five raw tables once per session object and composes
the plans of ``matrices``, ``indicators``, ``quotes`` and ``panel``. Only
the small table of receiver codes is stored, when the flows are first used;
nothing else runs until an action. Each property returns a fresh lazy
DataFrame, so Catalyst prunes columns and pushes filters down to the Parquet
scans of whichever job uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowpanel.plans import indicators as ind
from flowpanel.plans import matrices as mat
from flowpanel.plans import panel as pan
from flowpanel.plans import quotes as quo
from flowpanel.session import new_run_folder
from flowpanel.sources import tables
from flowpanel.sources.sinks import write_table


class Study:
    """Plans of the study over the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # raw tables
    @cached_property
    def cells(self) -> DataFrame:
        return tables.matrix_cells(self.spark, self.data_dir)

    @cached_property
    def indicator_rows(self) -> DataFrame:
        return tables.indicator_rows(self.spark, self.data_dir)

    @cached_property
    def quotes(self) -> DataFrame:
        return tables.price_quotes(self.spark, self.data_dir)

    @cached_property
    def region(self) -> DataFrame:
        return tables.region_members(self.spark, self.data_dir)

    @cached_property
    def access_groups(self) -> DataFrame:
        return tables.access_point_groups(self.spark, self.data_dir)

    # derived tables
    @property
    def edges(self) -> DataFrame:
        return mat.matrix_edges(self.cells)

    @property
    def lookup(self) -> DataFrame:
        return mat.receiver_lookup(self.cells)

    @cached_property
    def header_lookup(self) -> DataFrame:
        """The receiver codes the flows need, stored once per study."""
        folder = new_run_folder(self.spark, "receiver-codes")
        return write_table(mat.header_lookup(self.edges, self.lookup), folder)

    @property
    def flows(self) -> DataFrame:
        return mat.remittance_flows(self.edges, self.header_lookup)

    @property
    def stock(self) -> DataFrame:
        return mat.migrant_stock(self.edges)

    @property
    def indicators(self) -> DataFrame:
        return ind.country_indicators(self.indicator_rows)

    @property
    def clean_quotes(self) -> DataFrame:
        return quo.clean_quotes(self.quotes, self.access_groups)

    @property
    def costs(self) -> DataFrame:
        return quo.annual_corridor_costs(self.clean_quotes)

    @property
    def panel_costs(self) -> DataFrame:
        """The annual costs that rows of the panel can have. Quotes of other
        years and receivers are left out before they are rolled up."""
        quotes = pan.quotes_of_panel(self.clean_quotes, mat.remittance_years(self.edges), self.region)
        return quo.annual_corridor_costs(quotes)

    def panel(self, keep_cost_marker: bool = False) -> DataFrame:
        return pan.regional_panel(
            self.flows, self.stock, self.indicators, self.panel_costs, self.region,
            keep_cost_marker=keep_cost_marker,
        )

    @property
    def panel_without_costs(self) -> DataFrame:
        """The panel's rows without its cost columns, for jobs that need no
        prices: the quotes, by far the largest input, are then never read."""
        return pan.regional_panel(self.flows, self.stock, self.indicators, None, self.region)

    @property
    def model_panel(self) -> DataFrame:
        return pan.model_panel(self.panel())
