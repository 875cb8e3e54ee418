"""Slot order, -1 fill, day crossing, and agreement of training and serving features."""

import datetime as dt

from pyspark.sql import functions as F

from roadcast.functions.speed import with_congestion
from roadcast.operators import features as Fe
from roadcast.plans import forecasting as Fc
from roadcast.plans import queries as Q
from roadcast.plans.inputs import Inputs

UTC = dt.timezone.utc


def _links(spark):
    rows = [("0005", f"{3 + p:04d}", p) for p in range(5)] + [("0015", f"{13 + p:04d}", p) for p in range(5)]
    return spark.createDataFrame(rows, "target_id string, neighbor_id string, position int")


def _series(spark, rows):
    df = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint")
    return with_congestion(df)


def test_slot_order_and_fill(spark):
    t = lambda h, m: dt.datetime(2017, 12, 19, h, m, tzinfo=UTC)
    series = _series(spark, [
        ("0003", t(21, 16), 90, 2), ("0005", t(21, 16), 84, 2), ("0005", t(21, 17), 9, 1),
        ("0007", t(21, 18), 100, 3), ("0008", t(21, 18), 50, 1), ("0005", t(21, 19), 70, 2),
    ])
    anchors = spark.createDataFrame([("0005", t(21, 19)), ("0015", t(21, 19))], "target_id string, anchor_ts timestamp")
    got = {r["target_id"]: r["features"] for r in Fe.feature_vectors(anchors, _links(spark), series).collect()}
    assert got["0005"] == [45.0, -1, 42.0, -1, -1, -1, -1, 9.0, -1, -1, -1, -1, -1, -1, 33.33333206176758]
    assert got["0015"] == [-1.0] * 15
    slots = Fe.lagged_speeds(anchors, _links(spark), series).filter("target_id = '0005'")
    by_slot = {r["slot"]: r["value"] for r in slots.collect()}
    assert [by_slot[s] for s in range(15)] == got["0005"]


def test_lookup_crosses_midnight(spark):
    series = _series(spark, [("0005", dt.datetime(2017, 12, 18, 23, 58, tzinfo=UTC), 40, 1)])
    anchors = spark.createDataFrame([("0005", dt.datetime(2017, 12, 19, 0, 1, tzinfo=UTC))], "target_id string, anchor_ts timestamp")
    row = Fe.feature_vectors(anchors, _links(spark), series).first()
    assert row["features"][2] == 40.0


def test_missing_position_fills(spark):
    links = _links(spark).filter("NOT (target_id = '0005' AND position = 4)")
    t = dt.datetime(2017, 12, 19, 21, 16, tzinfo=UTC)
    series = _series(spark, [("0007", t, 30, 1)])
    anchors = spark.createDataFrame([("0005", t + dt.timedelta(minutes=3))], "target_id string, anchor_ts timestamp")
    assert Fe.feature_vectors(anchors, links, series).first()["features"][4] == -1.0


def test_training_features_equal_serving_features(spark, sf_small):
    inp = Inputs(spark, sf_small)
    examples = Q.training_examples(spark, sf_small)
    asks = examples.select("target_id", F.col("anchor_ts").alias("as_ts"), F.lit(True).alias("valid"))
    served = Fc.serving_features(asks, inp.links, inp.series)
    joined = examples.join(served, (examples.target_id == served.target_id) & (examples.anchor_ts == served.as_ts))
    assert joined.count() == examples.count()
    assert joined.filter(examples.features != served.features).count() == 0


def test_full_span_restricted_equals_training_examples(spark, sf_small):
    full = Q.training_examples_full_span(spark, sf_small)
    window = Q.training_examples(spark, sf_small)
    lo, hi = dt.datetime(2026, 3, 10, 17, 3, tzinfo=UTC), dt.datetime(2026, 3, 10, 18, 0, tzinfo=UTC)
    part = full.filter(F.col("anchor_ts").between(F.lit(lo), F.lit(hi)))
    assert sorted(part.collect()) == sorted(window.collect())
