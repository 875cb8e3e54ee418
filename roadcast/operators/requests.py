"""Forecast requests: validation and serving features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


REQUEST_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Surrounding white space: spaces, tabs and line breaks.
_EDGE_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"


def _strip(col: str):
    return F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def parse_requests(requests: DataFrame, links: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request_id: trimmed target, parsed time, and the first failing check; ``keep`` names further columns to keep."""
    targets = links.select(F.col("target_id").alias("_target")).distinct()
    trimmed = requests.dropDuplicates(["request_id"]).select(
        "request_id", _strip("target_id").alias("target_id"), _strip("as_of").alias("as_of"), *keep
    )
    parsed = trimmed.withColumn(
        "as_ts", F.when(F.col("as_of").rlike(REQUEST_TIME), F.try_to_timestamp(F.col("as_of"), F.lit("yyyy-MM-dd HH:mm:ss")))
    )
    checked = parsed.join(targets, F.col("target_id") == F.col("_target"), "left")
    reason = (
        F.when(F.col("target_id").isNull() | (F.col("target_id") == ""), F.lit("no_target"))
        .when(F.col("_target").isNull(), F.lit("unknown_target"))
        .when(F.col("as_ts").isNull(), F.lit("bad_time"))
    )
    return checked.select(
        "request_id", "target_id", "as_ts", reason.isNull().alias("valid"), reason.alias("reason"), *keep
    )
