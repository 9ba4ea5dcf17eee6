"""The staged plan from raw tables to the wide transfer table.

``Pipeline`` names each intermediate result once; every attribute is a lazy
DataFrame, so a job that uses only the rates never scans the transfers, and
Catalyst prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fxflows.config import DEFAULT, Settings
from fxflows.operators import dims, staging, star
from fxflows.sources.tables import read_table


class Pipeline:
    """Staging, fact and wide table over the raw tables of one folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        settings: Settings = DEFAULT,
        raw_transfers: DataFrame | None = None,
        raw_rates: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._raw_transfers = raw_transfers
        self._raw_rates = raw_rates

    def table(self, name: str) -> DataFrame:
        if self.data_dir is None:
            raise ValueError(f"no folder to read {name} from")
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_transfers(self) -> DataFrame:
        if self._raw_transfers is not None:
            return self._raw_transfers
        return self.table("raw_transfers")

    @cached_property
    def raw_rates(self) -> DataFrame:
        if self._raw_rates is not None:
            return self._raw_rates
        return self.table("raw_rates")

    @cached_property
    def clean_transfers(self) -> DataFrame:
        return staging.clean_transfers(self.raw_transfers)

    @cached_property
    def clean_rates(self) -> DataFrame:
        return staging.clean_rates(self.raw_rates)

    @cached_property
    def latest_rates(self) -> DataFrame:
        return staging.latest_rates(self.raw_rates, self.settings)

    @cached_property
    def rated_transfers(self) -> DataFrame:
        return staging.rated_transfers(self.clean_transfers, self.latest_rates)

    @cached_property
    def fact_transfers(self) -> DataFrame:
        return star.fact_transfers(self.rated_transfers, self.settings)

    @cached_property
    def wide_transfers(self) -> DataFrame:
        return star.wide_transfers(self.fact_transfers, self.spark, self.settings)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return dims.dim_currency(self.spark)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dims.dim_country(self.spark)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dims.dim_channel(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.settings.calendar_start, self.settings.calendar_end)
