"""Moving the old key-value store into tables: minute series, model registry and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import store_log as S
from roadcast.sources.batches import read_batches, write_batch
from roadcast.sources.bucket_store import write_delta

REGISTRY = "target_id string, model_path string, registered_at timestamp, version string"
FORECASTS = "as_of timestamp, target_id string, stored_value string, written_at timestamp, speed_class int, is_clear boolean"


def migrate_old_store(spark: SparkSession, writes: DataFrame, out_root: str) -> DataFrame:
    """Load the store's write log into tables under ``out_root`` and account for every entry, by kind.

    Returns ``kind``, ``n_writes``, ``n_entries``, ``n_loaded`` and ``n_left_out``. Entries of known
    kinds whose last value is malformed go to ``quarantine``. A second run into the same folder writes nothing.
    """
    series, registry, forecasts = S.import_store_series(writes), S.registry_entries(writes), S.store_forecasts_latest(writes)
    write_delta(series, f"{out_root}/series", 0, "bucket_ts")
    write_batch(registry.filter("version is not null"), f"{out_root}/registry", 0)
    write_batch(forecasts.filter("speed_class is not null"), f"{out_root}/forecasts", 0)
    rejects = [
        S.store_series_rejects(writes).select("key", "field", "value", "written_at", F.lit("series").alias("kind")),
        registry.filter("version is null").select(F.lit(S.REGISTRY_KEY), "target_id", "model_path", "registered_at", F.lit("model")),
        forecasts.filter("speed_class is null").select(
            F.date_format("as_of", "yyyy-MM-dd HH:mm:ss"), "target_id", "stored_value", "written_at", F.lit("forecast")
        ),
    ]
    write_batch(rejects[0].union(rejects[1]).union(rejects[2]), f"{out_root}/quarantine", 0)

    entries = writes.groupBy(S.write_kind().alias("kind"), "db", "key", "field").agg(F.count("*").alias("n"))
    counts = entries.groupBy("kind").agg(F.sum("n").alias("n_writes"), F.count("*").alias("n_entries"))
    tables = {
        "series": read_batches(spark, f"{out_root}/series/deltas", "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint, day date"),
        "model": read_batches(spark, f"{out_root}/registry", REGISTRY),
        "forecast": read_batches(spark, f"{out_root}/forecasts", FORECASTS),
    }
    loaded = spark.createDataFrame([("other", 0)], "kind string, n_loaded bigint")
    for kind, table in tables.items():
        loaded = loaded.union(table.agg(F.lit(kind), F.count("*")))
    known = loaded.join(counts, "kind", "left").fillna(0)
    return known.select("kind", "n_writes", "n_entries", "n_loaded", (F.col("n_entries") - F.col("n_loaded")).alias("n_left_out"))
