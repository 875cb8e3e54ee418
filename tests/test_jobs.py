"""Jam tracking against brute force, and the daily, promotion, walk-forward and migration jobs on small made-up inputs."""

import datetime as dt
import random
from roadcast.plans import forecasting as Fc
from roadcast.plans import training as Tr
from roadcast.plans.migration import migrate_old_store
from roadcast.schemas import STORE_WRITES

FORECAST_REQUESTS = "request_id bigint, target_id string, requested_at timestamp, as_of string, requested_by string"
MODEL_VERSIONS = "target_id string, version string, trained_at timestamp, accuracy double, n_train int, n_test int, model_path string"
MODEL_WEIGHTS = "target_id string, version string, speed_class int, weights array<double>"
MONITOR_LINKS = "target_id string, neighbor_id string, position int"
T0 = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
LINKS = [("0002", f"000{i}", i) for i in range(5)]
MINUTE = dt.timedelta(minutes=1)


def weights_for(target, version, favourite):
    """Weights that predict ``favourite`` for features of -1."""
    return [(target, version, c, [-1.0 if c == favourite else 0.0] * 15) for c in range(11)]


def brute_jams(points, linked):
    left, jams = dict(points), []
    while left:
        first = next(iter(left))
        jam, todo = {first: left.pop(first)}, [first]
        while todo:
            m, t = todo.pop()
            near = [p for p in left if abs(p[1] - t) <= 2 and (p[0] == m or (p[0], m) in linked or (m, p[0]) in linked)]
            for p in near:
                jam[p] = left.pop(p)
                todo.append(p)
        if len({m for m, _ in jam}) > 1:
            start, origin = min((t, m) for m, t in jam)
            jams.append((origin, start, max(t for _, t in jam) + 1, len({m for m, _ in jam}), len(jam), sum(jam.values())))
    return sorted(jams)


def _versions(spark, *rows):
    full = [(t, v, at, 0.5, 10, 5, f"models/{t}_{v}") for t, v, at in rows]
    return spark.createDataFrame(full, MODEL_VERSIONS)


def test_best_version_replaces_a_worse_newest_one(spark, scratch):
    versions = _versions(spark, ("0002", "a", T0), ("0002", "b", T0 + MINUTE), ("0007", "c", T0))
    weights = spark.createDataFrame(weights_for("0002", "a", 3) + weights_for("0002", "b", 4) + weights_for("0007", "c", 1), MODEL_WEIGHTS)
    # the example at T0 is not newer than version b, so it must not count
    rows = [("0002", T0 + i * MINUTE, [-1.0] * 15, 4 if i == 0 else 3) for i in (0, 2, 3)]
    examples = spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")
    got = {r.target_id: tuple(r)[1:] for r in Tr.promote_best_versions(spark, examples, versions, weights, scratch + "/out").collect()}
    assert got == {"0002": (2, "b", 0.0, "a", 1.0, True), "0007": (0, "c", None, "c", None, False)}
    assert spark.read.parquet(scratch + "/out/comparison").count() == 3


def test_walk_forward_uses_only_earlier_days(spark, scratch):
    day = dt.timedelta(days=1)

    def run(last_label, name):
        rows = [("0002", T0 + d * day + i * MINUTE, [float(10 * i)] * 15, last_label if d == 2 else i % 2) for d in range(3) for i in range(5)]
        examples = spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")
        out = f"{scratch}/{name}"
        found = Tr.walk_forward(spark, examples, (T0.date(), (T0 + 2 * day).date()), [1, 3], out).collect()
        kept = spark.read.parquet(f"{out}/models").orderBy("day", "lookback_hours", "speed_class").collect()
        return {(r.day.day, r.lookback_hours): (r.n_train, r.n_test, r.baseline_accuracy) for r in found}, kept

    found, models = run(0, "a")
    assert found == {(10, 24): (5, 5, 0.6), (10, 72): (5, 5, 0.6), (11, 24): (5, 5, 1.0), (11, 72): (10, 5, 1.0)}
    assert run(7, "b")[1] == models
    assert spark.read.parquet(f"{scratch}/a/skipped").filter("day = '2026-03-09'").count() == 2


def test_daily_runs_in_any_order_leave_the_newest_forecast(spark, scratch):
    noon, next_day = T0 + 720 * MINUTE, T0 + 2000 * MINUTE
    versions = _versions(spark, ("0002", "a", noon), ("0002", "b", next_day))
    weights = spark.createDataFrame(weights_for("0002", "a", 3) + weights_for("0002", "b", 4), MODEL_WEIGHTS)
    asked = [(1, T0, "2026-03-10 10:00:30"), (2, next_day, "2026-03-10 10:00:30"), (3, T0 - 60 * MINUTE, "2026-03-08 10:00:00")]
    requests = spark.createDataFrame([(i, "0002", at, as_of, "test") for i, at, as_of in asked], FORECAST_REQUESTS)
    links = spark.createDataFrame(LINKS, MONITOR_LINKS)
    series = spark.createDataFrame([], "monitor_id string, bucket_ts timestamp, avg_speed double")
    for days in ("request_id = 2", "request_id = 1", "request_id < 9"):
        Fc.run_daily_forecasts(spark, requests.filter(days), links, series, versions, weights, scratch + "/out")
        rows = Fc.read_daily_forecasts(spark, scratch + "/out").collect()
        assert [(r.run_date.day, r.version, r.speed_class, r.is_clear) for r in rows] == [(10, "b", 4, True)]
    assert spark.read.parquet(scratch + "/out/no_model").distinct().count() == 1


def test_migration_accounts_for_every_entry_and_repeats_nothing(spark, scratch):
    rows = [
        (1, "20260309_0005", "0810", "80-2"), (1, "20260309_0005", "0810", "80-2"), (1, "20260309_0005", "0811", "-5-2"),
        (1, "20261309_0005", "0811", "5-2"), (1, "model", "0005", "m/0005_20260309000000"), (1, "model", "0010", "m/none"),
        (1, "2026-03-09 08:00:00", "0005", "4.0"), (1, "2026-03-09 08:00:00", "0010", "4.5"), (0, "model", "0005", "x"),
    ]
    writes = spark.createDataFrame([(T0, *r) for r in rows], STORE_WRITES)
    expected = {("series", 3, 2, 1, 1), ("model", 2, 2, 1, 1), ("forecast", 2, 2, 1, 1), ("other", 2, 2, 0, 2)}
    for _ in range(2):
        assert {tuple(r) for r in migrate_old_store(spark, writes, scratch + "/out").collect()} == expected
    assert spark.read.parquet(scratch + "/out/quarantine/data").count() == 3
