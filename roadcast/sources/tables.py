"""Batch readers of the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.session import ensure_settings

TABLES = (
    "traffic_records",
    "store_writes",
    "monitors",
    "monitor_links",
    "model_versions",
    "model_weights",
    "forecast_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the session is switched to UTC first."""
    ensure_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))
