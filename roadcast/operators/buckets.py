"""Per-monitor speed totals: minute buckets, sliding windows, hours, and the last-window rule.

Totals are sums and counts, so Spark aggregates them partially before the
shuffle; a hot monitor adds at most one row per task and key to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.speed import with_congestion

BUCKET_COLUMNS = ["monitor_id", "bucket_ts", "speed_sum", "vehicle_count"]


def speed_totals(readings: DataFrame, *keys) -> DataFrame:
    """Keyed sum of speed and count of readings."""
    return readings.groupBy(*keys).agg(
        F.sum(F.col("speed").cast("bigint")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")
    )


def minute_totals(readings: DataFrame, step: str = "minute") -> DataFrame:
    """Buckets per monitor and event-time minute (or another ``date_trunc`` unit)."""
    keyed = readings.select("monitor_id", F.date_trunc(step, "ts").alias("bucket_ts"), "speed")
    return speed_totals(keyed, "monitor_id", "bucket_ts")


def hourly_congestion(readings: DataFrame) -> DataFrame:
    """Per monitor and UTC hour: totals, average speed, class and verdict."""
    keyed = readings.select("monitor_id", F.date_trunc("hour", "ts").alias("hour_ts"), "speed")
    return with_congestion(speed_totals(keyed, "monitor_id", "hour_ts"))


def sliding_window_totals(readings: DataFrame, size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sum and count per monitor in event-time windows [start, start + size) starting every ``slide``."""
    windowed = readings.select("monitor_id", F.window("ts", size, slide).alias("w"), "speed")
    return speed_totals(windowed, "monitor_id", "w").select(
        "monitor_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "speed_sum",
        "vehicle_count",
    )


def last_window_per_minute(windows: DataFrame) -> DataFrame:
    """File each non-empty window under the minute of its end; the latest window_end wins."""
    latest = (
        windows.filter(F.col("vehicle_count") > 0)
        .groupBy("monitor_id", F.date_trunc("minute", "window_end").alias("bucket_ts"))
        .agg(F.max(F.struct("window_end", "speed_sum", "vehicle_count")).alias("w"))
    )
    return latest.select(
        "monitor_id",
        "bucket_ts",
        F.col("w.speed_sum").alias("speed_sum"),
        F.col("w.vehicle_count").alias("vehicle_count"),
        F.col("w.window_end").alias("window_end"),
    )


def minute_congestion(buckets: DataFrame) -> DataFrame:
    return with_congestion(buckets.select(*BUCKET_COLUMNS))


def combine_series(record_buckets: DataFrame, store_buckets: DataFrame) -> DataFrame:
    """One series from both sources; a bucket built from broker records wins whole."""
    records = record_buckets.select(*BUCKET_COLUMNS).withColumn("source", F.lit("records"))
    store_only = store_buckets.select(*BUCKET_COLUMNS).join(
        record_buckets.select("monitor_id", "bucket_ts"), ["monitor_id", "bucket_ts"], "left_anti"
    )
    combined = records.unionByName(store_only.withColumn("source", F.lit("store")))
    return with_congestion(combined).select(
        *BUCKET_COLUMNS, "avg_speed", "speed_class", "is_clear", "source"
    )


def hourly_series(series: DataFrame) -> DataFrame:
    """Minute series summed per monitor and UTC hour, with the hourly average speed."""
    hourly = series.groupBy("monitor_id", F.date_trunc("hour", "bucket_ts").alias("bucket_ts")).agg(
        F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count")
    )
    return with_congestion(hourly)


def scan_day(series: DataFrame, day: str, monitors: DataFrame) -> DataFrame:
    """One UTC day of the series for the monitors listed in ``monitors`` (column monitor_id)."""
    start = F.to_timestamp(F.lit(day))
    in_day = series.filter((F.col("bucket_ts") >= start) & (F.col("bucket_ts") < start + F.expr("INTERVAL 1 DAY")))
    wanted = monitors.select("monitor_id").distinct()
    return in_day.join(wanted, "monitor_id", "left_semi").drop("source")
