"""A day-partitioned store of additive totals on plain Parquet, merged on read.

Each micro-batch of the ingest appends its partial totals, by day, to the batch
table ``deltas``; a bucket's value is the sum over all batches.
Compaction rewrites closed days as resolved rows under
``compact/run=<id>/day=<date>/`` and records ``(day, upto, run)`` in
``compactions/`` only after the data is committed. Readers take, per day, the
compaction with the greatest ``upto`` plus the deltas of later batches, so the
store reads the same before, during and after a compaction, and a repeated
compaction changes nothing. Nothing is deleted; superseded files can be
expired by a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.session import new_id
from roadcast.sources.batches import read_batches, write_batch
from roadcast.sources.files import path_exists, write_once

SUM_COLUMNS = ["speed_sum", "vehicle_count"]


def write_delta(batch: DataFrame, root: str, batch_id: int, time_col: str) -> bool:
    """Append one micro-batch's totals (idempotent per batch id), partitioned by UTC day of ``time_col``."""
    rows = batch.withColumn("day", F.to_date(time_col))
    return write_batch(rows, f"{root}/deltas", batch_id, ["day"])


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_store(spark: SparkSession, root: str, keys: list[str], schema: str, marks: DataFrame | None = None) -> DataFrame:
    """Resolved rows: ``keys`` plus the summed totals and ``day``.

    ``schema`` is the DDL of the stored rows without ``day`` (keys and totals).
    ``marks`` (day, mark) limits the view to its days and to batches up to each day's mark.
    """
    full = f"{schema}, day date"
    if not path_exists(spark, f"{root}/deltas"):
        return _empty(spark, full)
    deltas = read_batches(spark, f"{root}/deltas", full)
    if marks is not None:
        deltas = deltas.join(marks, "day").filter(F.col("batch") <= F.col("mark"))
    if path_exists(spark, f"{root}/compactions"):
        log = spark.read.parquet(f"{root}/compactions")
        if marks is not None:
            log = log.join(marks.select("day"), "day", "left_semi")
        chosen = log.groupBy("day").agg(F.max(F.struct("upto", "run")).alias("c")).select(
            "day", F.col("c.upto").alias("upto"), F.col("c.run").alias("run")
        )
        compacted = spark.read.schema(f"{schema}, run string, day date").parquet(f"{root}/compact").join(
            F.broadcast(chosen), ["day", "run"]
        )
        later = deltas.join(F.broadcast(chosen), "day", "left").filter(
            F.col("batch") > F.coalesce(F.col("upto"), F.lit(-1))
        )
        parts = compacted.select(*keys, *SUM_COLUMNS, "day").unionByName(later.select(*keys, *SUM_COLUMNS, "day"))
    else:
        parts = deltas.select(*keys, *SUM_COLUMNS, "day")
    return parts.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def compact(spark: SparkSession, root: str, keys: list[str], schema: str, closed_before: str | None = None) -> int:
    """Rewrite each closed day (all days, or days before ``closed_before``) as resolved rows.

    Returns the number of days compacted in this call (0 when nothing changed).
    """
    if not path_exists(spark, f"{root}/deltas"):
        return 0
    deltas = read_batches(spark, f"{root}/deltas", f"{schema}, day date")
    if closed_before is not None:
        deltas = deltas.filter(F.col("day") < F.lit(closed_before).cast("date"))
    marks = deltas.groupBy("day").agg(F.max("batch").alias("upto"))
    if path_exists(spark, f"{root}/compactions"):
        done = spark.read.parquet(f"{root}/compactions").select("day", "upto")
        marks = marks.join(done, ["day", "upto"], "left_anti")
    # Batches may arrive while this runs: the marks are noted once, and only batches up to them are read.
    marks = spark.createDataFrame(marks.collect(), "day date, upto bigint")
    if marks.isEmpty():
        return 0
    run = new_id()
    view = read_store(spark, root, keys, schema, marks.withColumnRenamed("upto", "mark"))
    write_once(view.withColumn("run", F.lit(run)).select(*keys, *SUM_COLUMNS, "run", "day"), f"{root}/compact/run={run}", ["day"])
    n = marks.count()
    marks.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/compactions")
    return n
