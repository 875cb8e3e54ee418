"""Congestion analytics over minute buckets with average speed, class and verdict.

Per-monitor time-ordered work (episodes, flips, rolling sums) runs in windows
partitioned by monitor: each partition holds at most one row per minute of
the span, whatever the volume of raw readings behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _by_monitor():
    return Window.partitionBy("monitor_id").orderBy("bucket_ts")


def congestion_episodes(buckets: DataFrame, max_gap_minutes: int = 2) -> DataFrame:
    """Maximal runs of congested buckets at most ``max_gap_minutes`` apart with no clear bucket between."""
    w = _by_monitor()
    prev = buckets.select(
        "monitor_id",
        "bucket_ts",
        "vehicle_count",
        "avg_speed",
        "is_clear",
        F.lag("is_clear").over(w).alias("prev_clear"),
        F.lag("bucket_ts").over(w).alias("prev_ts"),
    )
    continues = (
        (F.col("prev_clear") == F.lit(False))
        & ((F.unix_seconds("bucket_ts") - F.unix_seconds("prev_ts")) <= max_gap_minutes * 60)
    )
    starts = prev.withColumn("start", F.when(~F.col("is_clear") & ~F.coalesce(continues, F.lit(False)), 1).otherwise(0))
    numbered = starts.withColumn(
        "episode", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).filter(~F.col("is_clear"))
    return numbered.groupBy("monitor_id", "episode").agg(
        F.min("bucket_ts").alias("start_ts"),
        F.timestamp_add("MINUTE", F.lit(1), F.max("bucket_ts")).alias("end_ts"),
        F.count(F.lit(1)).alias("n_minutes"),
        F.sum("vehicle_count").alias("vehicles"),
        F.min("avg_speed").alias("min_avg_speed"),
    ).drop("episode")


def congestion_profile_by_hour(buckets: DataFrame) -> DataFrame:
    return (
        buckets.groupBy("monitor_id", F.hour("bucket_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_minutes"), F.count_if(~F.col("is_clear")).alias("n_congested"))
        .withColumn("congested_share", F.col("n_congested") / F.col("n_minutes"))
    )


def daily_speed_summary(buckets: DataFrame) -> DataFrame:
    return (
        buckets.groupBy("monitor_id", F.to_date("bucket_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_minutes"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("speed_sum").alias("speed_sum"),
            F.min("avg_speed").alias("min_minute_speed"),
            F.max("avg_speed").alias("max_minute_speed"),
        )
        .withColumn("mean_speed", F.col("speed_sum").cast("double") / F.col("vehicles"))
        .select("monitor_id", "day", "n_minutes", "vehicles", "speed_sum", "mean_speed", "min_minute_speed", "max_minute_speed")
    )


def rolling_speed(buckets: DataFrame, minutes: int = 15) -> DataFrame:
    """Vehicle-weighted mean speed over the trailing ``minutes`` minutes (by time, not rows)."""
    frame = Window.partitionBy("monitor_id").orderBy(F.unix_seconds("bucket_ts")).rangeBetween(-(minutes - 1) * 60, 0)
    return buckets.select(
        "monitor_id",
        "bucket_ts",
        F.count(F.lit(1)).over(frame).alias("n_buckets"),
        F.sum("vehicle_count").over(frame).alias("vehicles"),
        (F.sum("speed_sum").over(frame).cast("double") / F.sum("vehicle_count").over(frame)).alias("rolling_speed"),
    )


def verdict_flips(buckets: DataFrame) -> DataFrame:
    w = _by_monitor()
    prev = buckets.select(
        "monitor_id",
        "bucket_ts",
        "is_clear",
        "avg_speed",
        F.lag("bucket_ts").over(w).alias("prev_ts"),
        F.lag("is_clear").over(w).alias("prev_clear"),
        F.lag("avg_speed").over(w).alias("prev_speed"),
    )
    flips = prev.filter(
        (F.unix_seconds("bucket_ts") - F.unix_seconds("prev_ts") == 60) & (F.col("prev_clear") != F.col("is_clear"))
    )
    return flips.select(
        "monitor_id",
        "bucket_ts",
        F.col("prev_clear").alias("from_clear"),
        F.col("is_clear").alias("to_clear"),
        F.col("prev_speed").alias("speed_before"),
        F.col("avg_speed").alias("speed_after"),
    )


def road_congestion_share(buckets: DataFrame, monitors: DataFrame) -> DataFrame:
    roads = monitors.select("monitor_id", "road_id")
    joined = buckets.join(roads, "monitor_id")
    return (
        joined.groupBy("road_id", F.date_trunc("hour", "bucket_ts").alias("hour_ts"))
        .agg(
            F.count_distinct("monitor_id").alias("n_monitors"),
            F.count(F.lit(1)).alias("n_minutes"),
            F.sum("vehicle_count").alias("vehicles"),
            F.count_if(~F.col("is_clear")).alias("n_congested"),
        )
        .withColumn("congested_share", F.col("n_congested") / F.col("n_minutes"))
    )


def top_congested_monitors(buckets: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day the k monitors with most congested minutes (ratio, then id, break ties).

    The rank filter lets Spark keep only the best k rows per day in each task
    before the shuffle, so a day never gathers all its monitors in one task.
    """
    daily = buckets.groupBy(F.to_date("bucket_ts").alias("day"), "monitor_id").agg(
        F.count_if(~F.col("is_clear")).alias("n_congested"), F.count(F.lit(1)).alias("n_minutes")
    ).filter(F.col("n_congested") >= 1)
    order = Window.partitionBy("day").orderBy(
        F.col("n_congested").desc(), (F.col("n_congested") / F.col("n_minutes")).desc(), F.col("monitor_id").asc()
    )
    ranked = daily.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "monitor_id", "n_congested", "n_minutes")


def vehicle_volume_by_road_hour(series: DataFrame, monitors: DataFrame) -> DataFrame:
    roads = monitors.select("monitor_id", "road_id")
    joined = series.join(roads, "monitor_id")
    return (
        joined.groupBy("road_id", F.hour("bucket_ts").alias("hour_of_day"))
        .agg(
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("speed_sum").alias("speed_sum"),
            F.count_distinct(F.to_date("bucket_ts")).alias("n_days"),
        )
        .withColumn("mean_speed", F.col("speed_sum").cast("double") / F.col("vehicles"))
        .select("road_id", "hour_of_day", "vehicles", "speed_sum", "mean_speed", "n_days")
    )


def hourly_speed_vectors(series: DataFrame, fill: float = -1.0) -> DataFrame:
    """Per monitor and hour, the 60 minute speeds in order, ``fill`` where a minute has no row.

    An hour's rows are brought together first: a vector begun in each task would send 60 values for every minute.
    """
    keyed = series.select(
        "monitor_id",
        F.date_trunc("hour", "bucket_ts").alias("hour_ts"),
        F.minute("bucket_ts").alias("k"),
        "avg_speed",
        "vehicle_count",
    ).repartition("monitor_id", "hour_ts")
    speeds = F.array(*[F.coalesce(F.max(F.when(F.col("k") == m, F.col("avg_speed"))), F.lit(fill)) for m in range(60)])
    return keyed.groupBy("monitor_id", "hour_ts").agg(
        speeds.alias("speeds"), F.count(F.lit(1)).cast("int").alias("n_present"), F.sum("vehicle_count").alias("vehicles")
    )
