"""Broker delivery health: redeliveries, lost offsets, arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are cut into blocks of this many values; ordering work happens
# inside a block (bounded size) and between block summaries, never over a
# whole broker partition in one task.
OFFSET_BLOCK = 1 << 20


def redelivery_report(records: DataFrame) -> DataFrame:
    per_offset = records.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    report = per_offset.groupBy("kafka_partition").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("n") > 1).alias("n_redelivered"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
    return report.withColumn(
        "n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")
    ).select("kafka_partition", "n_rows", "n_records", "n_redelivered", "min_offset", "max_offset", "n_missing")


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Ranges of offsets never seen between two seen offsets of a partition."""
    seen = (
        records.groupBy("kafka_partition", "kafka_offset")
        .agg(F.min("kafka_ts").alias("kafka_ts"))
        .withColumn("block", F.floor(F.col("kafka_offset") / block))
    )
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    nxt = seen.select(
        "kafka_partition",
        "block",
        "kafka_offset",
        "kafka_ts",
        F.lead(F.struct("kafka_offset", "kafka_ts")).over(in_block).alias("next"),
    )
    blocks = seen.groupBy("kafka_partition", "block").agg(
        F.min(F.struct("kafka_offset", "kafka_ts")).alias("first"), F.max("kafka_offset").alias("last_offset")
    )
    by_block = Window.partitionBy("kafka_partition").orderBy("block")
    block_next = blocks.select(
        "kafka_partition", "block", F.col("last_offset").alias("kafka_offset"), F.lead("first").over(by_block).alias("next_block")
    )
    pairs = nxt.join(block_next, ["kafka_partition", "block", "kafka_offset"], "left").select(
        "kafka_partition", "kafka_offset", "kafka_ts", F.coalesce("next", "next_block").alias("b")
    )
    gaps = pairs.filter(F.col("b").isNotNull() & (F.col("b.kafka_offset") > F.col("kafka_offset") + 1))
    return gaps.select(
        "kafka_partition",
        (F.col("kafka_offset") + 1).alias("gap_start"),
        (F.col("b.kafka_offset") - 1).alias("gap_end"),
        (F.col("b.kafka_offset") - F.col("kafka_offset") - 1).alias("n_missing"),
        F.col("kafka_ts").alias("before_ts"),
        F.col("b.kafka_ts").alias("after_ts"),
    )


def _lateness(readings: DataFrame):
    return (F.unix_micros("kafka_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def late_readings(readings: DataFrame, limit_seconds: float = 60.0) -> DataFrame:
    timed = readings.filter(F.col("has_event_ts")).withColumn("lateness_seconds", _lateness(readings))
    flagged = timed.filter((F.col("lateness_seconds") > limit_seconds) | (F.col("lateness_seconds") < 0))
    return flagged.select(
        "kafka_partition",
        "kafka_offset",
        "monitor_id",
        "ts",
        "kafka_ts",
        "lateness_seconds",
        F.when(F.col("lateness_seconds") < 0, F.lit("early")).otherwise(F.lit("late")).alias("kind"),
    )


def event_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    timed = readings.filter(F.col("has_event_ts")).select(
        F.date_trunc("hour", "kafka_ts").alias("arrival_hour"), _lateness(readings).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("arrival_hour").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "arrival_hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )
