"""Judging forecasts: late data, lead times, a model for all targets, and the gain over the last seen speed."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import evaluation as E
from roadcast.operators import features as Fe
from roadcast.operators import lateness as La
from roadcast.plans import shared_model as Sh
from roadcast.plans.inputs import Inputs

UTC = dt.timezone.utc


def at(hour, minute, second=0):
    return dt.datetime(2026, 3, 10, hour, minute, second, tzinfo=UTC)


def test_live_features_hold_only_what_had_arrived(spark):
    # Made-up readings: the second of 10:00 arrives after 10:01. Monitor 0006 only stands in the old store.
    readings = spark.createDataFrame(
        [("0005", at(10, 0, 10), 50, at(10, 0, 11)), ("0005", at(10, 0, 20), 30, at(10, 1, 30))], "monitor_id string, ts timestamp, speed int, kafka_ts timestamp"
    )
    writes = spark.createDataFrame(
        [(at(10, 0, 5), 1, "20260310_0006", "0959", "80-2"), (at(10, 0, 40), 1, "20260310_0006", "0959", "90-3")],
        "written_at timestamp, db int, key string, field string, value string",
    )
    links = spark.createDataFrame([("0005", 2, "0005"), ("0005", 3, "0006")], "target_id string, position int, neighbor_id string")
    anchors = spark.createDataFrame([("0005", at(10, minute)) for minute in range(3)], "target_id string, anchor_ts timestamp")
    rows = La.live_features(anchors, links, readings, writes).orderBy("anchor_ts").collect()
    known = [{slot: value for slot, value in enumerate(row.features) if value != -1} for row in rows]
    assert known == [{}, {12: 50.0, 8: 30.0}, {7: 40.0, 3: 30.0}]


def test_examples_by_lead_time_are_those_of_each_gap(spark, sf_small):
    inp, span = Inputs(spark, sf_small), (at(6, 0), at(8, 0))
    together = Fe.examples_by_lead_time(inp.series, inp.links, *span, [0, 5])
    for gap in (0, 5):
        single = Fe.training_examples(inp.series, inp.links, *span, gap=gap)
        own = together.filter(F.col("lead_minutes") == gap).select(*single.columns)
        assert sorted(own.collect()) == sorted(single.collect()) != []


def test_gain_and_bounds_equal_plain_resampling(spark):
    rng = np.random.default_rng(5)
    start, n = at(0, 0), 20 * 60
    labels = rng.integers(0, 3, n)  # made-up speed classes, one a minute
    predictions = np.where(rng.random(n) < 0.5, labels, 9)
    minutes = [start + dt.timedelta(minutes=i) for i in range(n)]
    series = spark.createDataFrame([("0005", t, int(c)) for t, c in zip(minutes, labels)], "monitor_id string, bucket_ts timestamp, speed_class int")
    scored = spark.createDataFrame(
        [("0005", "v", t, int(c), int(p)) for t, c, p in zip(minutes, labels, predictions)],
        "target_id string, version string, anchor_ts timestamp, label int, prediction int",
    )
    row, again = (E.model_skill(part, series).first() for part in (scored, scored.repartition(5)))
    assert row == again
    model, last = (predictions == labels)[1:], labels[:-1] == labels[1:]  # nothing was seen before the first minute
    assert (row.n_eval, row.model_accuracy, row.last_seen_accuracy) == (n - 1, model.mean(), last.mean())
    hour = np.arange(1, n) // 60
    gains, sizes = np.bincount(hour, model.astype(int) - last.astype(int)), np.bincount(hour)
    times = rng.poisson(1, (100_000, 20))
    drawn = (times @ gains) / (times @ sizes)
    low, high = np.quantile(drawn, [0.01, 0.04]), np.quantile(drawn, [0.96, 0.99])
    assert low[0] <= row.gain_low <= low[1] and high[0] <= row.gain_high <= high[1]


def test_the_shared_model_serves_targets_of_any_kind(spark, scratch):
    # Made-up examples: the label follows the latest own speed. Target 0010 has no training rows, and no model.
    rows = [("0005", at(6, i), [-1.0] * 12 + [10.0 * (i % 2) + 5.0] + [1.0 + i % 3] * 2, i % 2) for i in range(50)]
    rows += [(target, at(19, i), [-1.0] * 12 + [10.0 * (i % 2) + 5.0] + [1.0 + i % 3] * 2, i % 2) for target in ("0005", "0010") for i in range(6)]
    examples = spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")
    own = spark.createDataFrame([("0005", "v1", [[1.0] * 15] + [[0.0] * 15] * 10)], "target_id string, version string, W array<array<double>>")
    found = {r.target_id: r for r in Sh.train_shared_model(spark, examples, own, at(18, 0), scratch + "/out").collect()}
    assert {t: (r.n_train, r.n_test, r.own_version) for t, r in found.items()} == {"0005": (50, 6, "v1"), "0010": (0, 6, None)}
    assert found["0005"].shared_accuracy == found["0010"].shared_accuracy > 0.8
    assert found["0005"].own_accuracy is not None and found["0010"].own_accuracy is None


@pytest.mark.parametrize("cut", [1, 3])
def test_partition_lag_does_not_depend_on_how_the_input_is_cut(spark, sf_small, scratch, cut):
    from roadcast.streaming import jobs as J
    from tests.test_streaming import _split_files, _stage

    parts = _split_files(f"{sf_small}/traffic_records.parquet", scratch, 4, [("kafka_ts", "descending")])
    for staged in (parts[:cut], parts[cut:]):  # a stop and a restart between them
        _stage(staged, f"{scratch}/inbox")
        stream = J.read_records_stream(spark, f"{scratch}/inbox", max_files_per_trigger=2)
        J.run_partition_lag(stream, f"{scratch}/lag", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    got = J.read_partition_lag(spark, f"{scratch}/lag")
    J.run_partition_lag(J.read_records_stream(spark, f"{sf_small}/traffic_records.parquet"), f"{scratch}/whole", f"{scratch}/other", available_now=True).awaitTermination()
    assert sorted(got.collect()) == sorted(J.read_partition_lag(spark, f"{scratch}/whole").collect())
    assert got.groupBy("batch_start").agg(F.min("lag_seconds").alias("least")).filter("least != 0").count() == 0
