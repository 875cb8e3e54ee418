"""Continuous jobs: ingest, quarantine, raw landing, throughput, republishing.

Every job reads the records with a declared schema and counts each record once,
however late it or a copy of it arrives; the stream's state tells which offsets
have been seen. Outputs are batch tables, in which a replayed batch appears once.
A restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.operators import buckets as B
from roadcast.operators import records as R
from roadcast.schemas import TRAFFIC_RECORDS
from roadcast.session import ensure_settings
from roadcast.sources import bucket_store as store
from roadcast.sources.batches import read_batches, write_batch
from roadcast.sources.files import is_directory
from roadcast.streaming.deliveries import new_records
from roadcast.streaming.triggers import start

REJECT_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string, reason string"
MESSAGE_SCHEMA = "kafka_partition int, kafka_offset bigint, value string"
LANDED_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string, arrival_date date"
BUCKET_SCHEMA = "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint"
WINDOW_SCHEMA = "monitor_id string, window_start timestamp, window_end timestamp, speed_sum bigint, vehicle_count bigint"


def read_records_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records as a stream: a Kafka topic (``kafka_options``) or Parquet files under ``path``."""
    ensure_settings(spark)
    if kafka_options is not None:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(TRAFFIC_RECORDS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        # A single Parquet file: watch its folder, restricted to that file name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _write_new(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, trigger_interval: str
) -> StreamingQuery:
    """Call ``write`` with the new records of each batch. To read them more than once, it has to keep them."""
    return start(new_records(stream).writeStream.foreachBatch(write), checkpoint, available_now, trigger_interval)


def _classified(stream: DataFrame) -> DataFrame:
    return R.classify_records(stream, dedupe=False)


def run_ingest(
    stream: DataFrame,
    store_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Validate, quarantine rejects, and add each batch's minute totals to the bucket store."""

    def write(records: DataFrame, batch_id: int) -> None:
        records.persist()
        write_batch(R.rejects_only(records), quarantine_root, batch_id)
        store.write_delta(B.minute_totals(R.readings_only(records)), store_root, batch_id, "bucket_ts")
        records.unpersist()

    return _write_new(_classified(stream), write, checkpoint, available_now, trigger_interval)


def read_buckets(spark: SparkSession, store_root: str) -> DataFrame:
    return store.read_store(spark, store_root, ["monitor_id", "bucket_ts"], BUCKET_SCHEMA)


def compact_buckets(spark: SparkSession, store_root: str, closed_before: str | None = None) -> int:
    return store.compact(spark, store_root, ["monitor_id", "bucket_ts"], BUCKET_SCHEMA, closed_before)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return read_batches(spark, quarantine_root, REJECT_SCHEMA).select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, LANDED_SCHEMA).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "arrival_date")


def read_messages(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, MESSAGE_SCHEMA).select("kafka_partition", "kafka_offset", "value")


def run_sliding_ingest(
    stream: DataFrame,
    store_root: str,
    checkpoint: str,
    size: str = "20 seconds",
    slide: str = "10 seconds",
    available_now: bool = False,
    trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """The original ingest: sliding-window totals per batch, added to a window store."""

    def write(records: DataFrame, batch_id: int) -> None:
        store.write_delta(B.sliding_window_totals(records, size, slide), store_root, batch_id, "window_end")

    readings = R.readings_only(_classified(stream)).select(*R.RECORD_KEY, "monitor_id", "speed", "ts")
    return _write_new(readings, write, checkpoint, available_now, trigger_interval)


def read_last_windows(spark: SparkSession, store_root: str) -> DataFrame:
    """Each minute's last non-empty window, from the window store."""
    windows = store.read_store(spark, store_root, ["monitor_id", "window_start", "window_end"], WINDOW_SCHEMA)
    return B.last_window_per_minute(windows)


def run_quarantine(
    stream: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = False,
    trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Append every distinct invalid record with its reason to a Parquet quarantine table."""
    def write(records: DataFrame, batch_id: int) -> None:
        write_batch(R.rejects_only(records), quarantine_path, batch_id)

    return _write_new(_classified(stream), write, checkpoint, available_now, trigger_interval)


def run_raw_landing(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = False,
    trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Land each distinct record unchanged, partitioned by UTC arrival date."""

    def write(records: DataFrame, batch_id: int) -> None:
        write_batch(records.withColumn("arrival_date", F.to_date("kafka_ts")), table_path, batch_id, ["arrival_date"])

    return _write_new(stream, write, checkpoint, available_now, trigger_interval)


def run_message_rate(
    stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = False,
    trigger_interval: str = "5 seconds", late_after: str | None = None,
) -> StreamingQuery:
    """Delivered rows, tombstones and highest offset per partition and arrival minute (update mode).

    ``late_after`` bounds the state by an arrival-time watermark; left unset,
    every minute stays open so replays of old files still count.
    """
    src = stream.withWatermark("kafka_ts", late_after) if late_after else stream
    counts = src.groupBy("kafka_partition", F.date_trunc("minute", "kafka_ts").alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.max("kafka_offset").alias("max_offset"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    return start(writer, checkpoint, available_now, trigger_interval)


def read_message_rate(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest update of each (partition, minute)."""
    schema = "kafka_partition int, arrival_minute timestamp, n_rows bigint, n_null_values bigint, max_offset bigint"
    rows = read_batches(spark, out_root, schema)
    latest = rows.groupBy("kafka_partition", "arrival_minute").agg(
        F.max(F.struct("batch", "n_rows", "n_null_values", "max_offset")).alias("r")
    )
    return latest.select(
        "kafka_partition", "arrival_minute", "r.n_rows", "r.n_null_values", "r.max_offset"
    )


def run_partition_lag(
    stream: DataFrame, out_root: str, checkpoint: str, interval: int = 5, available_now: bool = False, trigger_interval: str = "5 seconds"
) -> StreamingQuery:
    """Note, as records arrive, each broker partition's newest arrival per ``interval`` seconds.

    A maximum stays right however the input is cut up, ordered or delivered again, so the job needs no state.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        since = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / interval) * interval)
        newest = batch.groupBy(since.alias("batch_start"), "kafka_partition").agg(F.max("kafka_ts").alias("arrived"))
        write_batch(newest, out_root, batch_id)

    return start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now, trigger_interval)


def read_partition_lag(spark: SparkSession, out_root: str, interval: int = 5) -> DataFrame:
    """After each interval with arrivals, how far every partition seen so far is behind the newest arrival."""
    rows = read_batches(spark, out_root, "batch_start timestamp, kafka_partition int, arrived timestamp")
    rows = rows.groupBy("batch_start", "kafka_partition").agg(F.max("arrived").alias("arrived"))
    last, step = rows.agg(F.max("batch_start")).first()[0], F.make_dt_interval(secs=F.lit(interval))
    so_far = Window.partitionBy("kafka_partition").orderBy("batch_start")
    held = rows.select(
        "kafka_partition", "batch_start", F.max("arrived").over(so_far).alias("partition_ts"),
        F.coalesce(F.lead("batch_start").over(so_far) - step, F.lit(last).cast("timestamp")).alias("until"),
    )
    # A partition keeps its newest arrival until its next one.
    filled = held.select("kafka_partition", "partition_ts", F.explode(F.sequence("batch_start", "until", step)).alias("batch_start"))
    filled = filled.join(rows.select("batch_start").distinct(), "batch_start", "left_semi")
    newest = filled.groupBy("batch_start").agg(F.max("partition_ts").alias("newest_ts"))
    lag = (F.unix_micros("newest_ts") - F.unix_micros("partition_ts")) / 1e6
    return filled.join(newest, "batch_start").select("batch_start", "kafka_partition", "partition_ts", "newest_ts", lag.alias("lag_seconds"))


def run_watermarked_minutes(
    stream: DataFrame, out_path: str, checkpoint: str, delay: str = "1 minute", available_now: bool = False,
    trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Minute totals closed by an event-time watermark; readings later than ``delay`` are dropped."""
    # One event-time watermark both bounds the de-duplication state (copies share
    # their event time) and closes the minutes.
    readings = R.readings_only(R.classify_records(stream, dedupe=False))
    distinct = readings.withWatermark("ts", delay).dropDuplicatesWithinWatermark(R.RECORD_KEY)
    totals = (
        distinct.groupBy("monitor_id", F.window("ts", "1 minute").alias("w"))
        .agg(F.sum(F.col("speed").cast("bigint")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))
        .select("monitor_id", F.col("w.start").alias("bucket_ts"), "speed_sum", "vehicle_count")
    )
    writer = totals.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(writer, checkpoint, available_now, trigger_interval)


def run_republish(
    stream: DataFrame, checkpoint: str, out_path: str | None = None, kafka_options: dict[str, str] | None = None,
    available_now: bool = False, trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Publish each valid reading once as canonical JSON, to a Kafka topic or a Parquet folder."""

    def write(records: DataFrame, batch_id: int) -> None:
        messages = R.canonical_messages(R.readings_only(records))
        if kafka_options is None:
            write_batch(messages, out_path, batch_id)
            return
        # A topic has no transactions here: a batch that is replayed after a stop is sent again, with the same keys.
        key = F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
        messages.select(key.alias("key"), "value").write.format("kafka").options(**kafka_options).save()

    return _write_new(_classified(stream), write, checkpoint, available_now, trigger_interval)
