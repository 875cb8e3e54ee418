"""Periods of service, promotion and rollback on small made-up registries."""

import datetime as dt

from roadcast.operators import registry as Re
from roadcast.plans import forecasting as Fc
from roadcast.plans import queries as Q

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 3, 1)
VERSIONS = "target_id string, version string, trained_at timestamp, accuracy double, model_path string"
WEIGHTS = "target_id string, version string, speed_class int, weights array<double>"


def favouring(version, speed_class):
    """Weights that predict ``speed_class`` for features of -1."""
    return [("0005", version, c, [-1.0 if c == speed_class else 0.0] * 15) for c in range(11)]


def test_promotion_changes_what_serves_from_then_on(spark, scratch):
    versions = spark.createDataFrame([("0005", f"v{i}", T0 + i * DAY, 0.5, "path") for i in (1, 2, 6)], VERSIONS)
    weights = spark.createDataFrame(favouring("v1", 7) + favouring("v2", 2) + favouring("v6", 9), WEIGHTS)
    examples = spark.createDataFrame(
        # From day 4 on v2 would be the better one, but that is not known when v1 is promoted.
        [("0005", T0 + 3 * DAY, [-1.0] * 15, 7)] + [("0005", T0 + 5 * DAY, [-1.0] * 15, 2)] * 3,
        "target_id string, anchor_ts timestamp, features array<double>, label int",
    )
    links = spark.createDataFrame([("0005", "0005", 2)], "target_id string, neighbor_id string, position int")
    series = spark.createDataFrame([], "monitor_id string, bucket_ts timestamp, avg_speed double")
    asked = {1: 0.5, 2: 1, 3: 2.5, 4: 4, 5: 5.9, 6: 6}
    requests = spark.createDataFrame(
        [(i, "0005", "2026-03-09 10:00:00", T0 + days * DAY) for i, days in asked.items()], "request_id bigint, target_id string, as_of string, requested_at timestamp"
    )
    serve = lambda name: {
        r.request_id: (r.version, r.in_service_since, r.speed_class)
        for r in Fc.run_registered_forecasts(spark, requests, links, series, weights, f"{scratch}/registry", f"{scratch}/{name}").collect()
    }
    for _ in range(2):  # registering again adds nothing
        Fc.register_trained(spark, versions, weights, f"{scratch}/registry")
    before = {1: (None, None, None), 2: ("v1", T0 + DAY, 7), **{i: ("v2", T0 + 2 * DAY, 2) for i in (3, 4, 5)}, 6: ("v6", T0 + 6 * DAY, 9)}
    assert serve("before") == before
    for i in range(2):  # promoting what serves already changes nothing
        Fc.promote_at(spark, examples, versions, weights, T0 + 4 * DAY, f"{scratch}/registry", f"{scratch}/promotion{i}")
    assert serve("after") == before | {i: ("v1", T0 + 4 * DAY, 7) for i in (4, 5)}
    assert [r.request_id for r in spark.read.parquet(f"{scratch}/after/unanswered").collect()] == [1]


def test_periods_of_changes_at_one_time(spark):
    changes = [("a", "v1", T0, False), ("a", "v2", T0, False), ("a", "v2", T0 + DAY, True), ("a", "v3", T0 + 2 * DAY, False), ("a", "v1", T0 + 2 * DAY, True)]
    periods = Re.service_periods(spark.createDataFrame(changes, Re.CHANGES)).orderBy("since").collect()
    assert [(r.version, r.since, r.until) for r in periods] == [("v2", T0, T0 + 2 * DAY), ("v1", T0 + 2 * DAY, None)]


def test_requests_from_before_a_promotion_keep_their_answers(spark, sf_mid):
    late = dt.datetime(2027, 1, 1)
    unpromoted = {r.request_id: r for r in Q.forecast_with_promoted_models(spark, sf_mid, late).collect()}
    promoted = {r.request_id: r for r in Q.forecast_with_promoted_models(spark, sf_mid).collect()}
    at = Q.RUN_TIME.replace(tzinfo=None)
    assert promoted.keys() == unpromoted.keys() and all(unpromoted[i] == r for i, r in promoted.items() if r.requested_at < at)
