"""The old key-value store, recovered from its write log.

Each (key, field) entry keeps the value of its latest write: the greatest
(written_at, value) pair, which is a partial-aggregate-friendly ``max`` of a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_KEY = r"\A[0-9]{8}_[0-9]{4}\z"
SERIES_FIELD = r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"
SERIES_VALUE = r"\A([0-9]+)-([0-9]+)\z"
FORECAST_KEY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REGISTRY_KEY = "model"
TRAFFIC_DB = 1


def write_kind() -> Column:
    """What a write belongs to: ``series``, ``model``, ``forecast`` or ``other``."""
    is_day = F.try_to_timestamp(F.substring("key", 1, 8), F.lit("yyyyMMdd")).isNotNull()
    is_time = F.try_to_timestamp(F.col("key"), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (
        F.when(F.col("db") != TRAFFIC_DB, "other")
        .when(F.col("key").rlike(SERIES_KEY) & F.col("field").rlike(SERIES_FIELD) & is_day, "series")
        .when(F.col("key") == REGISTRY_KEY, "model")
        .when(F.col("key").rlike(FORECAST_KEY) & is_time, "forecast")
        .otherwise("other")
    )


def series_writes(writes: DataFrame) -> DataFrame:
    """Writes of minute-series entries: db 1, key yyyyMMdd_<4 digits> naming a real date, field HHmm."""
    day = F.try_to_timestamp(F.substring("key", 1, 8), F.lit("yyyyMMdd"))
    return (
        writes.filter((F.col("db") == TRAFFIC_DB) & F.col("key").rlike(SERIES_KEY) & F.col("field").rlike(SERIES_FIELD))
        .withColumn("_day", day)
        .filter(F.col("_day").isNotNull())
    )


def latest_writes(writes: DataFrame, *keys: str) -> DataFrame:
    """Per entry, the value of the write with the greatest written_at (greatest value on ties)."""
    latest = writes.groupBy(*keys).agg(F.max(F.struct("written_at", "value")).alias("w"))
    return latest.select(*keys, F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at"))


def _series_entries(writes: DataFrame) -> DataFrame:
    entries = latest_writes(series_writes(writes), "key", "field")
    sum_text = F.regexp_extract("value", SERIES_VALUE, 1)
    count_text = F.regexp_extract("value", SERIES_VALUE, 2)
    return entries.select(
        "key",
        "field",
        "value",
        "written_at",
        F.when(F.col("value").rlike(SERIES_VALUE), sum_text.try_cast("bigint")).alias("speed_sum"),
        F.when(F.col("value").rlike(SERIES_VALUE), count_text.try_cast("bigint")).alias("vehicle_count"),
    )


def import_store_series(writes: DataFrame) -> DataFrame:
    """Minute buckets from the store's series entries; malformed winning values give no row."""
    entries = _series_entries(writes).filter(F.col("speed_sum").isNotNull() & (F.col("vehicle_count") > 0))
    bucket_ts = F.try_to_timestamp(
        F.concat(F.substring("key", 1, 8), F.col("field")), F.lit("yyyyMMddHHmm")
    )
    return entries.select(
        F.substring("key", 10, 4).alias("monitor_id"), bucket_ts.alias("bucket_ts"), "speed_sum", "vehicle_count"
    )


def store_series_rejects(writes: DataFrame) -> DataFrame:
    """Series entries whose winning value is not ``<sum>-<count>`` with a positive count."""
    entries = _series_entries(writes)
    return entries.filter(~(F.col("speed_sum").isNotNull() & F.coalesce(F.col("vehicle_count") > 0, F.lit(False)))).select(
        "key",
        "field",
        "value",
        "written_at",
        F.substring("key", 10, 4).alias("monitor_id"),
        F.try_to_timestamp(F.concat(F.substring("key", 1, 8), F.col("field")), F.lit("yyyyMMddHHmm")).alias("bucket_ts"),
    )


def store_series_conflicts(writes: DataFrame) -> DataFrame:
    """Series entries written with at least two distinct values, and the value that survived."""
    stats = series_writes(writes).groupBy("key", "field").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("value").alias("n_values"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.max(F.struct("written_at", "value")).getField("value").alias("final_value"),
    )
    return stats.filter(F.col("n_values") >= 2)


def registry_entries(writes: DataFrame) -> DataFrame:
    """The model path each target pointed to at the end of the log, and the version that the path names."""
    reg = latest_writes(
        writes.filter((F.col("db") == TRAFFIC_DB) & (F.col("key") == REGISTRY_KEY)), "field"
    ).select(
        F.col("field").alias("target_id"), F.col("value").alias("model_path"), F.col("written_at").alias("registered_at")
    )
    tail = F.substring_index("model_path", "_", -1)
    version = F.when(F.col("model_path").contains("_") & tail.rlike(r"\A[0-9]{14}\z"), tail)
    return reg.withColumn("version", version)


def store_model_registry(writes: DataFrame, versions: DataFrame) -> DataFrame:
    """``registry_entries``, and whether a known training run published the path."""
    known_paths = versions.filter(F.col("model_path").isNotNull()).select(
        F.col("model_path").alias("_known")
    ).distinct()
    return (
        registry_entries(writes)
        .join(known_paths, F.col("model_path") == F.col("_known"), "left")
        .select("target_id", "model_path", "registered_at", "version", F.col("_known").isNotNull().alias("known"))
    )


def store_forecasts_latest(writes: DataFrame) -> DataFrame:
    """Forecasts stored by earlier prediction runs, latest write per request time and target."""
    as_of = F.try_to_timestamp(F.col("key"), F.lit("yyyy-MM-dd HH:mm:ss"))
    candidates = writes.filter((F.col("db") == TRAFFIC_DB) & F.col("key").rlike(FORECAST_KEY)).withColumn("_as_of", as_of)
    latest = latest_writes(candidates.filter(F.col("_as_of").isNotNull()), "_as_of", "field")
    number = F.col("value").try_cast("double")
    whole = F.when(
        F.col("value").rlike(r"\A[0-9]+(\.[0-9]+)?\z") & (number == F.floor(number)) & number.between(0, 10),
        number.cast("int"),
    )
    return latest.select(
        F.col("_as_of").alias("as_of"),
        F.col("field").alias("target_id"),
        F.col("value").alias("stored_value"),
        "written_at",
        whole.alias("speed_class"),
    ).withColumn("is_clear", F.col("speed_class") >= 4)


def export_kv(buckets: DataFrame) -> DataFrame:
    """Buckets as key-value triples: yyyyMMdd_<monitor>, HHmm, <sum>-<count>."""
    return buckets.select(
        F.concat(F.date_format("bucket_ts", "yyyyMMdd"), F.lit("_"), F.col("monitor_id")).alias("key"),
        F.date_format("bucket_ts", "HHmm").alias("field"),
        F.concat_ws("-", F.col("speed_sum").cast("string"), F.col("vehicle_count").cast("string")).alias("value"),
    )
