"""Which model of a target is in service at any time.

The registry is a log of changes: from a time on, a version serves its target. A new version starts when it has
been trained, and a promotion puts an earlier one back from its own time on. Changes are only ever added, so
what served in the past stays known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.operators.models import usable_versions

CHANGES = "target_id string, version string, since timestamp, promoted boolean"


def trained_changes(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Every usable version goes into service when it has been trained."""
    return usable_versions(versions, weights).select("target_id", "version", F.col("trained_at").alias("since"), F.lit(False).alias("promoted")).distinct()


def service_periods(changes: DataFrame) -> DataFrame:
    """``changes`` with ``until``, when the next version took over (null for the one in service).

    Of changes at one time, a promotion counts last, and the greatest version last among the others. A version
    that takes over from itself goes on with its period.
    """
    in_order = Window.partitionBy("target_id").orderBy("since", "promoted", "version")
    new = changes.distinct().withColumn("before", F.lag("version").over(in_order)).where("before IS NULL OR before != version").drop("before")
    return new.withColumn("until", F.lead("since").over(in_order)).where("until IS NULL OR until > since")


def promotions(changes: DataFrame, best: DataFrame, at: dt.datetime) -> DataFrame:
    """The changes that put each target's ``best`` version (target_id, version) into service at ``at``, where another one serves then."""
    serving = in_service(best.withColumn("at", F.lit(at)), service_periods(changes), "at")
    changed = serving.where("in_service IS NULL OR in_service != version")
    return changed.select("target_id", "version", F.col("at").alias("since"), F.lit(True).alias("promoted"))


def in_service(rows: DataFrame, periods: DataFrame, at: str) -> DataFrame:
    """Add ``in_service`` and ``in_service_since`` to rows with a target_id: the version that served at the row's time ``at``.

    Both are null if none did. A period includes its start and not its end.
    """
    served = periods.select(F.col("target_id").alias("_target"), F.col("version").alias("in_service"), F.col("since").alias("in_service_since"), "until")
    during = (F.col(at) >= F.col("in_service_since")) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    return rows.join(served, (F.col("target_id") == F.col("_target")) & during, "left").drop("_target", "until")
