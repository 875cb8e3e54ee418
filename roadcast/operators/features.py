"""Neighbour features for the speed classifier.

A target monitor has up to ``positions`` related monitors in road order (itself
in the middle). The feature vector at anchor minute ``a`` holds, at slot
``positions * j + p``, the average speed of the monitor at position ``p`` in the
minute ``a - (lags - j) * step`` (``j = 0`` oldest), or ``fill`` when that monitor
or minute has no data. Lookups are by exact minute, across days.

Vectors are built from the series side: every bucket is sent to the anchors it
feeds (a bounded fan-out of links x lags), grouped per anchor with one
codegen-friendly pivot, and left-joined to the anchors so that empty vectors
survive. No anchor ever waits on a scan of the whole series.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


POSITIONS = 5
LAGS = 3
FILL = -1.0
MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)


def shift(ts: Column, step: dt.timedelta, n) -> Column:
    """ts + n * step, with n a column or an int."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("SECOND", (n_col * F.lit(int(step.total_seconds()))).cast("bigint"), ts)


def links_of(links: DataFrame) -> DataFrame:
    """Topology rows, one per target and position."""
    return links.select("target_id", "position", "neighbor_id").dropDuplicates(["target_id", "position"])


def targets_of(links: DataFrame) -> DataFrame:
    return links.select("target_id").distinct()


def neighbor_series(links: DataFrame, series: DataFrame) -> DataFrame:
    """Each target's related monitors' series, tagged with their position."""
    topo = links_of(links)
    return series.join(topo, series["monitor_id"] == topo["neighbor_id"]).select(
        "target_id", "position", "neighbor_id", "bucket_ts", "avg_speed"
    )


def anchor_grid(targets: DataFrame, first: dt.datetime, last: dt.datetime, step: dt.timedelta) -> DataFrame:
    """Every target at every step from ``first`` to ``last`` inclusive."""
    return targets.select(
        "target_id",
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.make_dt_interval(secs=F.lit(int(step.total_seconds()))))
        ).alias("anchor_ts"),
    )


def training_anchors(links: DataFrame, run_time: dt.datetime, hours: int = 1, lags: int = LAGS) -> DataFrame:
    """One anchor per minute of the look-back: i = 60H down to 3, anchor = T - (i - 3) minutes."""
    i = F.explode(F.sequence(F.lit(60 * hours), F.lit(lags), F.lit(-1))).alias("i")
    return targets_of(links).select("target_id", i).select(
        "target_id", F.col("i").cast("int").alias("i"), shift(F.lit(run_time), MINUTE, -(F.col("i") - lags)).alias("anchor_ts")
    )


def _pivot(slot: Column, value: Column, n_slots: int, fill: float) -> list[Column]:
    return [F.coalesce(F.max(F.when(slot == s, value)), F.lit(fill)) for s in range(n_slots)]


def feature_vectors(
    anchors: DataFrame,
    links: DataFrame,
    series: DataFrame,
    step: dt.timedelta = MINUTE,
    lags: int = LAGS,
    positions: int = POSITIONS,
    fill: float = FILL,
    window: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """Add ``features`` (array of lags x positions doubles) to ``anchors`` (target_id, anchor_ts, ...).

    ``window`` optionally bounds the anchors' time range so that only the series
    rows that can feed them are read.
    """
    values = series.select("monitor_id", "bucket_ts", "avg_speed")
    if window is not None:
        lo, hi = window
        values = values.filter(
            (F.col("bucket_ts") >= F.lit(lo - step * lags)) & (F.col("bucket_ts") <= F.lit(hi - step))
        )
    topo = links_of(links).filter(F.col("position").between(0, positions - 1))
    fed = (
        values.join(topo, values["monitor_id"] == topo["neighbor_id"])
        .select("target_id", "position", "bucket_ts", "avg_speed", F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("j"))
        .select(
            "target_id",
            shift(F.col("bucket_ts"), step, F.lit(lags) - F.col("j")).alias("anchor_ts"),
            (F.col("j") * positions + F.col("position")).alias("slot"),
            F.col("avg_speed").alias("value"),
        )
    )
    if window is not None:
        fed = fed.filter(F.col("anchor_ts").between(F.lit(window[0]), F.lit(window[1])))
    return with_features(anchors, fed, lags * positions, fill)


def with_features(anchors: DataFrame, fed: DataFrame, n_slots: int = LAGS * POSITIONS, fill: float = FILL) -> DataFrame:
    """Add ``features`` to ``anchors`` from the values fed to them (target_id, anchor_ts, slot, value)."""
    joined = anchors.join(fed, ["target_id", "anchor_ts"], "left")
    return joined.groupBy(*anchors.columns).agg(F.array(*_pivot(F.col("slot"), F.col("value"), n_slots, fill)).alias("features"))


def present_count(features: Column, fill: float = FILL) -> Column:
    return F.size(F.filter(features, lambda x: x != F.lit(fill))).cast("int")


def within(series: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The minutes of the series that can matter; the range reaches the scan."""
    return series.filter(F.col("bucket_ts").between(F.lit(first), F.lit(last)))


def lookup_slots(
    moments: DataFrame,
    links: DataFrame,
    series: DataFrame,
    keys: list[str],
    positions: int = POSITIONS,
    fill: float = FILL,
) -> DataFrame:
    """Slot values for explicit moments.

    ``moments`` has ``keys`` (including target_id), ``j`` and ``minute_ts``; each moment is
    expanded to its positions and looked up by exact minute in the series.
    Returns keys, slot, neighbor_id (null without a link), minute_ts and value.
    """
    topo = links_of(links)
    expanded = moments.select(*keys, "j", "minute_ts", F.explode(F.sequence(F.lit(0), F.lit(positions - 1))).alias("position"))
    with_links = expanded.join(topo, ["target_id", "position"], "left")
    values = series.select(F.col("monitor_id").alias("neighbor_id"), F.col("bucket_ts").alias("minute_ts"), "avg_speed")
    looked = with_links.join(values, ["neighbor_id", "minute_ts"], "left")
    return looked.select(
        *keys,
        (F.col("j") * positions + F.col("position")).cast("int").alias("slot"),
        "neighbor_id",
        "minute_ts",
        F.coalesce(F.col("avg_speed"), F.lit(fill)).alias("value"),
    )


def lagged_speeds(anchors: DataFrame, links: DataFrame, series: DataFrame, lags: int = LAGS, positions: int = POSITIONS) -> DataFrame:
    """One row per anchor and slot with the neighbour, the minute looked up and its speed or -1."""
    moments = anchors.select(
        "target_id", "anchor_ts", F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("j")
    ).withColumn("minute_ts", shift(F.col("anchor_ts"), MINUTE, F.col("j") - lags))
    return lookup_slots(moments, links, series, ["target_id", "anchor_ts"], positions)


def assemble(slots: DataFrame, keys: list[str], n_slots: int, fill: float = FILL) -> DataFrame:
    return slots.groupBy(*keys).agg(F.array(*_pivot(F.col("slot"), F.col("value"), n_slots, fill)).alias("features"))


def labeled_anchors(
    series: DataFrame,
    links: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    gap: int = 0,
    step: dt.timedelta = MINUTE,
) -> DataFrame:
    """Anchors on the grid [first, last] whose target has its own bucket at anchor + gap steps.

    Labels come from the target's own series, so the anchors are read off that
    series instead of being generated and probed one by one.
    """
    targets = targets_of(links)
    # Bound the label minutes on the stored column itself so the range reaches the scan.
    lo, hi = first + step * gap, last + step * gap
    own = series.filter(F.col("bucket_ts").between(F.lit(lo), F.lit(hi))).join(
        targets, series["monitor_id"] == targets["target_id"]
    )
    anchor = shift(F.col("bucket_ts"), step, -gap)
    return (
        own.select("target_id", anchor.alias("anchor_ts"), F.col("avg_speed").alias("label_speed"), F.col("speed_class").alias("label"))
        .filter(F.col("anchor_ts").between(F.lit(first), F.lit(last)))
    )


def examples_by_lead_time(series: DataFrame, links: DataFrame, first: dt.datetime, last: dt.datetime, leads: list[int]) -> DataFrame:
    """Examples for forecasts ``leads`` minutes ahead: an anchor's features, built once, with the label of each later minute."""
    labels = reduce(
        DataFrame.unionByName,
        (labeled_anchors(series, links, first, last, gap).select("target_id", "anchor_ts", F.lit(gap).alias("lead_minutes"), "label") for gap in leads),
    )
    anchors = labels.groupBy("target_id", "anchor_ts").agg(F.collect_list(F.struct("lead_minutes", "label")).alias("labels"))
    vectors = feature_vectors(anchors, links, series, window=(first, last))
    return vectors.select("target_id", "anchor_ts", "features", F.inline("labels"))


def on_grid(ts: Column, first: dt.datetime, step: dt.timedelta) -> Column:
    return ((F.unix_seconds(ts) - F.lit(int(first.replace(tzinfo=dt.timezone.utc).timestamp()))) % F.lit(int(step.total_seconds()))) == 0


def training_examples(
    series: DataFrame,
    links: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    gap: int = 0,
    step: dt.timedelta = MINUTE,
    lags: int = LAGS,
    positions: int = POSITIONS,
) -> DataFrame:
    """Labelled examples on the anchor grid [first, last]: features and the target's speed class."""
    labeled = labeled_anchors(series, links, first, last, gap, step).filter(on_grid(F.col("anchor_ts"), first, step))
    examples = feature_vectors(
        labeled.select("target_id", "anchor_ts", "label"), links, series, step, lags, positions, window=(first, last)
    )
    return examples.select("target_id", "anchor_ts", "features", "label")


def drifting_moments(links: DataFrame, run_time: dt.datetime, hours: int = 1, lags: int = LAGS) -> DataFrame:
    """Per target and i = 60H..3: moment j at T - 60i + i*j seconds, label at T - 57i + 60 seconds.

    These are the offsets the original training loop computed (spacing shrinks
    from 60 s to 3 s), each floored to its minute.
    """
    base = F.lit(int(run_time.replace(tzinfo=dt.timezone.utc).timestamp()))
    i = F.col("i")
    rows = targets_of(links).select("target_id", F.explode(F.sequence(F.lit(60 * hours), F.lit(lags), F.lit(-1))).alias("i"))
    rows = rows.select(
        "target_id",
        F.col("i").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("j"),
    )
    return rows.select(
        "target_id",
        "i",
        "j",
        F.date_trunc("minute", F.timestamp_seconds(base - F.lit(60) * i + i * F.col("j"))).alias("minute_ts"),
        F.date_trunc("minute", F.timestamp_seconds(base - F.lit(57) * i + F.lit(60))).alias("label_ts"),
    )


def training_examples_drifting(
    series: DataFrame, links: DataFrame, run_time: dt.datetime, hours: int = 1, lags: int = LAGS, positions: int = POSITIONS
) -> DataFrame:
    series = within(series, run_time - dt.timedelta(hours=hours, minutes=1), run_time)
    moments = drifting_moments(links, run_time, hours, lags)
    slots = lookup_slots(moments, links, series, ["target_id", "i"], positions)
    vectors = assemble(slots, ["target_id", "i"], lags * positions)
    meta = moments.groupBy("target_id", "i").agg(
        F.min(F.when(F.col("j") == 0, F.col("minute_ts"))).alias("anchor_ts"), F.first("label_ts").alias("label_ts")
    )
    labels = series.select(F.col("monitor_id").alias("target_id"), F.col("bucket_ts").alias("label_ts"), F.col("speed_class").alias("label"))
    labeled = meta.join(labels, ["target_id", "label_ts"])
    return labeled.join(vectors, ["target_id", "i"]).select("target_id", "i", "anchor_ts", "features", "label")
