"""Broker records: parsing, validation, quarantine and canonical re-encoding.

A record is identified by (kafka_partition, kafka_offset); a redelivered copy
is an identical row. Parsing happens before de-duplication so the shuffle that
drops copies carries only the narrow parsed columns, not the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.payload import canonical_message, parse_payload, payload_columns, rejection_reason

RECORD_KEY = ["kafka_partition", "kafka_offset"]
# Epoch milliseconds Spark can turn into a timestamp (years 0001..9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _parsed(value: str) -> Column:
    """The payload as a VARIANT. Behind ``explode`` it is computed once, not in every expression that uses it."""
    return F.explode(F.array(parse_payload(F.col(value)))).alias("_v")


def parse_messages(records: DataFrame) -> DataFrame:
    """Every delivered row's payload fields as text, without validation (copies kept)."""
    parsed = records.select(*RECORD_KEY, "value", _parsed("value"))
    cols = payload_columns(F.col("value"))
    return parsed.select(
        *RECORD_KEY,
        cols["is_object"].alias("is_object"),
        cols["monitor_id"].alias("monitor_id"),
        cols["speed_text"].alias("speed_text"),
        cols["event_ms"].alias("event_ms"),
    )


def classify_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct record with its reading fields or its rejection reason.

    Columns: kafka_partition, kafka_offset, kafka_ts, value (kept for rejected rows only),
    monitor_id, speed, ts, has_event_ts, reason (null when valid).
    """
    parsed = records.select(*RECORD_KEY, "kafka_ts", "value", _parsed("value"))
    cols = payload_columns(F.col("value"))
    fields = parsed.select(
        *RECORD_KEY,
        "kafka_ts",
        "value",
        cols["is_object"].alias("is_object"),
        cols["monitor_id"].alias("monitor_id"),
        cols["speed_type"].alias("speed_type"),
        cols["speed_text"].alias("speed_text"),
        cols["event_ms"].alias("event_ms"),
    )
    reason = rejection_reason(F.col("is_object"), F.col("monitor_id"), F.col("speed_type"), F.col("speed_text"))
    usable_ms = F.col("event_ms").between(_MIN_MS, _MAX_MS)
    out = fields.select(
        *RECORD_KEY,
        "kafka_ts",
        reason.alias("reason"),
        F.col("value"),
        "monitor_id",
        F.col("speed_text"),
        usable_ms.alias("_has_ts"),
        "event_ms",
    ).select(
        *RECORD_KEY,
        "kafka_ts",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.col("monitor_id")).alias("monitor_id"),
        F.when(F.col("reason").isNull(), F.col("speed_text").try_cast("int")).alias("speed"),
        F.when(
            F.col("reason").isNull(),
            F.when(F.col("_has_ts"), F.timestamp_millis(F.col("event_ms"))).otherwise(F.col("kafka_ts")),
        ).alias("ts"),
        F.when(F.col("reason").isNull(), F.coalesce(F.col("_has_ts"), F.lit(False))).alias("has_event_ts"),
        "reason",
    )
    # Copies of a record are identical rows, so their parsed rows are identical
    # too: a plain hash-aggregated distinct on the narrow columns drops them.
    return out.distinct() if dedupe else out


def valid_readings(records: DataFrame) -> DataFrame:
    """Validated readings, one per distinct record, with event time (payload ts, else arrival)."""
    return classify_records(records).filter(F.col("reason").isNull()).select(
        *RECORD_KEY, "kafka_ts", "monitor_id", "speed", "ts", "has_event_ts"
    )


def readings_only(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        *RECORD_KEY, "kafka_ts", "monitor_id", "speed", "ts", "has_event_ts"
    )


def rejected_messages(records: DataFrame) -> DataFrame:
    """Distinct records that cannot become readings, with the first reason each fails."""
    return rejects_only(classify_records(records))


def rejects_only(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "kafka_ts", "value", "reason")


def canonical_messages(readings: DataFrame) -> DataFrame:
    """Each reading re-encoded once as canonical JSON, keyed by its source record."""
    return readings.select(
        *RECORD_KEY, canonical_message(F.col("monitor_id"), F.col("speed"), F.col("ts")).alias("value")
    )
