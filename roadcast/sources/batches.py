"""Tables that streaming jobs append to, each micro-batch exactly once.

A batch's files lie under ``data/batch=<id>/attempt=<name>/`` and count only once
``commits/batch=<id>/`` names the attempt. A job that stops half-way leaves an
attempt that no reader sees; its replay writes another one. A writer looks at its own batch alone,
however many came before. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.session import new_id
from roadcast.sources.files import committed, path_exists

COMMIT = "batch bigint, attempt string"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """One complete attempt for each batch."""
    path = f"{root}/commits"
    rows = spark.read.schema("attempt string, batch bigint").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COMMIT)
    return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Append a batch's rows unless an earlier attempt has committed them. Returns True when it wrote."""
    spark, commit = df.sparkSession, f"{root}/commits/batch={batch_id}"
    if committed(spark, commit):
        return False
    attempt = new_id()
    df.write.partitionBy(*partition_by or []).parquet(f"{root}/data/batch={batch_id}/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(commit)
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all committed batches, with their ``batch``. ``schema`` is the DDL of the rows, partition columns last."""
    if not path_exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    rows = spark.read.schema(f"{schema}, {COMMIT}").parquet(f"{root}/data")
    return rows.join(_commits(spark, root), ["batch", "attempt"]).drop("attempt")
