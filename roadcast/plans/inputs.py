"""Shared derived inputs of the jobs, built lazily from a folder of tables.

Every query composes these plans; nothing is materialised unless a job asks
for it, so Catalyst sees (and prunes) the whole plan from the Parquet scans on.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import buckets as B
from roadcast.operators import records as R
from roadcast.operators import store_log as S
from roadcast.sources.derived import derived_table
from roadcast.sources.tables import read_table, table_path

UTC = dt.timezone.utc


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


# Default parameters of the scheduled jobs.
RUN_TIME = utc(2026, 3, 10, 18, 0, 0)  # training run time T
SCAN_DAY = "2026-03-10"
SCAN_TARGET = "0005"
RECORD_DAYS = (dt.date(2026, 3, 9), dt.date(2026, 3, 11))  # span of the broker records
FULL_SPAN = (utc(2026, 3, 6, 0, 0), utc(2026, 3, 11, 23, 59))  # store log plus broker records
HOURLY_SPAN = (utc(2026, 3, 6, 0, 0), utc(2026, 3, 11, 23, 0))
FORECAST_HOURS = (utc(2026, 3, 9, 0, 0), utc(2026, 3, 11, 23, 0))


class Inputs:
    """Lazily built DataFrames over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        return self.table("traffic_records")

    @cached_property
    def classified(self) -> DataFrame:
        """Distinct records with reading fields or rejection reason, materialised once per input version."""
        return derived_table(
            self.spark,
            "classified_records",
            [table_path(self.data_dir, "traffic_records")],
            lambda: R.classify_records(self.records),
        )

    @cached_property
    def readings(self) -> DataFrame:
        return R.readings_only(self.classified)

    @cached_property
    def minute_totals(self) -> DataFrame:
        return B.minute_totals(self.readings)

    @cached_property
    def minute_congestion(self) -> DataFrame:
        return B.minute_congestion(self.minute_totals)

    @cached_property
    def store_writes(self) -> DataFrame:
        return self.table("store_writes")

    @cached_property
    def store_buckets(self) -> DataFrame:
        return S.import_store_series(self.store_writes)

    @cached_property
    def series(self) -> DataFrame:
        """The combined minute series, materialised once per version of its two inputs."""
        return derived_table(
            self.spark,
            "minute_series",
            [table_path(self.data_dir, "traffic_records"), table_path(self.data_dir, "store_writes")],
            lambda: B.combine_series(self.minute_totals, self.store_buckets),
        )

    @cached_property
    def links(self) -> DataFrame:
        return self.table("monitor_links")

    @cached_property
    def monitors(self) -> DataFrame:
        return self.table("monitors")

    @cached_property
    def versions(self) -> DataFrame:
        return self.table("model_versions")

    @cached_property
    def weights(self) -> DataFrame:
        return self.table("model_weights")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("forecast_requests")
