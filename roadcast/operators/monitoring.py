"""Sensor health and catalogue checks over readings, buckets and topology."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def monitor_daily_health(readings: DataFrame) -> DataFrame:
    """Per monitor and UTC day: readings, active minutes, first/last reading, longest silence.

    Readings are first reduced to one row per monitor and second (min/max time,
    count), with partial aggregation, so a hot monitor never lands whole in one
    task. Gaps inside one second are below one second, so the longest silence in
    whole seconds is the largest gap between consecutive non-empty seconds, or 0.
    """
    per_second = readings.groupBy(
        "monitor_id", F.to_date("ts").alias("day"), F.date_trunc("second", "ts").alias("sec")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    order = Window.partitionBy("monitor_id", "day").orderBy("sec")
    gaps = per_second.withColumn(
        "gap", F.floor((F.unix_micros("lo") - F.lag(F.unix_micros("hi")).over(order)) / F.lit(1_000_000))
    )
    return gaps.groupBy("monitor_id", "day").agg(
        F.sum("n").alias("n_readings"),
        F.count_distinct(F.date_trunc("minute", "sec")).alias("n_minutes"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
        F.when(F.sum("n") > 1, F.coalesce(F.max("gap"), F.lit(0))).cast("bigint").alias("max_gap_seconds"),
    )


def speed_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("speed", [0.1, 0.5, 0.9], accuracy)
    return readings.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "monitor_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def distinct_monitors_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return readings.groupBy(F.date_trunc("hour", "ts").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.approx_count_distinct("monitor_id", rsd).cast("double").alias("approx_monitors")
    )


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def silent_monitors(readings: DataFrame, monitors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active catalogue monitors without a valid reading on a day of [first, last]."""
    active = monitors.filter(F.col("status") == "active").select(
        "monitor_id", "road_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    heard = readings.select("monitor_id", F.to_date("ts").alias("day")).filter(
        F.col("day").between(F.lit(first), F.lit(last))
    ).distinct()
    return active.join(heard, ["monitor_id", "day"], "left_anti").select("monitor_id", "day", "road_id")


def _reading_span(readings: DataFrame) -> DataFrame:
    """One row per monitor; joins come after it, so a busy monitor is one row to them."""
    return readings.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def unknown_monitors(readings: DataFrame, monitors: DataFrame) -> DataFrame:
    known = monitors.select("monitor_id")
    return _reading_span(readings).join(known, "monitor_id", "left_anti")


def retired_monitor_traffic(readings: DataFrame, monitors: DataFrame) -> DataFrame:
    out_of_service = monitors.filter(F.col("status").isin("retired", "maintenance")).select("monitor_id", "status")
    return _reading_span(readings).join(out_of_service, "monitor_id").select("monitor_id", "status", "n_readings", "first_ts", "last_ts")


def dangling_links(links: DataFrame, monitors: DataFrame, positions: int = 5) -> DataFrame:
    slots = links.select("target_id").distinct().select(
        "target_id", F.explode(F.sequence(F.lit(0), F.lit(positions - 1))).alias("position")
    )
    linked = slots.join(links.select("target_id", "position", "neighbor_id").dropDuplicates(["target_id", "position"]), ["target_id", "position"], "left")
    known = monitors.select(F.col("monitor_id").alias("_known"))
    checked = linked.join(known, F.col("neighbor_id") == F.col("_known"), "left")
    problem = F.when(F.col("neighbor_id").isNull(), F.lit("missing_position")).when(
        F.col("_known").isNull(), F.lit("unknown_neighbor")
    )
    return checked.select("target_id", "position", "neighbor_id", problem.alias("problem")).filter(F.col("problem").isNotNull())
