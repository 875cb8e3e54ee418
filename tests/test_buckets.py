"""Window edges, the last-window rule, speed classes and the store round trip."""

import datetime as dt

from roadcast.functions.speed import with_congestion
from roadcast.operators import buckets as B
from roadcast.operators import congestion as C
from roadcast.operators import store_log as S


def _readings(spark):
    day = dt.datetime(2017, 12, 19, 21, 16, tzinfo=dt.timezone.utc)
    rows = [(s, v) for s, v in [(5, 30), (12, 50), (35, 40), (45, 44), (55, 9)]]
    data = [("0005", v, day + dt.timedelta(seconds=s)) for s, v in rows]
    return spark.createDataFrame(data, "monitor_id string, speed int, ts timestamp")


def test_sliding_windows_and_last_window(spark):
    readings = _readings(spark)
    windows = B.sliding_window_totals(readings)
    by_end = {r["window_end"].strftime("%H:%M:%S"): (r["speed_sum"], r["vehicle_count"]) for r in windows.collect()}
    assert by_end == {
        "21:16:10": (30, 1), "21:16:20": (80, 2), "21:16:30": (50, 1), "21:16:40": (40, 1),
        "21:16:50": (84, 2), "21:17:00": (53, 2), "21:17:10": (9, 1),
    }
    assert sum(c for _, c in by_end.values()) == 2 * readings.count()
    last = {r["bucket_ts"].strftime("%H:%M"): (r["speed_sum"], r["vehicle_count"]) for r in B.last_window_per_minute(windows).collect()}
    assert last == {"21:16": (84, 2), "21:17": (9, 1)}
    minute = {r["bucket_ts"].strftime("%H:%M"): (r["speed_sum"], r["vehicle_count"]) for r in B.minute_totals(readings).collect()}
    assert minute == {"21:16": (173, 5)}


def test_speed_classes_and_verdicts(spark):
    cases = [(0, 1, 0, False), (99, 10, 0, False), (10, 1, 1, False), (399, 10, 3, False), (40, 1, 4, True),
             (999, 10, 9, True), (100, 1, 10, True), (250, 1, 10, True)]
    df = spark.createDataFrame([(s, c) for s, c, _, _ in cases], "speed_sum bigint, vehicle_count bigint")
    got = [(r["speed_class"], r["is_clear"]) for r in with_congestion(df).collect()]
    assert got == [(k, v) for _, _, k, v in cases]
    third = with_congestion(spark.createDataFrame([(100, 3)], "speed_sum bigint, vehicle_count bigint")).first()
    assert third["avg_speed"] == 33.33333206176758


def test_export_then_import_is_identity(spark):
    readings = _readings(spark).unionByName(
        spark.createDataFrame([("0042", 7, dt.datetime(2026, 3, 9, 0, 1, 2))], "monitor_id string, speed int, ts timestamp")
    )
    buckets = B.minute_totals(readings)
    kv = S.export_kv(buckets)
    writes = kv.selectExpr("timestamp'2026-03-09 00:00:00' AS written_at", "1 AS db", "key", "field", "value")
    back = S.import_store_series(writes)
    assert sorted(back.collect()) == sorted(buckets.select(*B.BUCKET_COLUMNS).collect())


def test_store_latest_write_wins_and_bad_values(spark):
    # Made-up write log of the old store.
    rows = [
        ("2026-03-06 10:00:00", 1, "20260306_0005", "1000", "10-1"),
        ("2026-03-06 10:00:10", 1, "20260306_0005", "1000", "84-2"),
        ("2026-03-06 10:00:00", 1, "20260306_0006", "1000", "50-1"),
        ("2026-03-06 10:00:10", 1, "20260306_0006", "1000", "-5-2"),
        ("2026-03-06 10:00:10", 1, "20260306_0007", "1000", "5-0"),
        ("2026-03-06 10:00:10", 1, "20260230_0007", "1000", "5-1"),
        ("2026-03-06 10:00:10", 1, "20260306_7", "1000", "5-1"),
        ("2026-03-06 10:00:10", 0, "20260306_0008", "1000", "5-1"),
        ("2026-03-06 10:00:10", 1, "20260306_0009", "2400", "5-1"),
    ]
    df = spark.createDataFrame(rows, "written_at string, db int, key string, field string, value string").selectExpr(
        "cast(written_at as timestamp) written_at", "db", "key", "field", "value"
    )
    got = [(r["monitor_id"], r["speed_sum"], r["vehicle_count"]) for r in S.import_store_series(df).collect()]
    assert got == [("0005", 84, 2)]
    rejects = {r["key"] for r in S.store_series_rejects(df).collect()}
    assert rejects == {"20260306_0006", "20260306_0007"}


def test_hourly_vectors_are_built_where_an_hour_is_complete(spark):
    hour = dt.datetime(2026, 3, 10, 7, tzinfo=dt.timezone.utc)
    rows = [("0005", hour + dt.timedelta(minutes=m), m * 3, 3) for m in range(0, 80, 2)]
    series = with_congestion(spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint"))
    vectors = C.hourly_speed_vectors(series.repartition(4))
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate(") < plan.index("Exchange")  # rows are shuffled, not vectors of one minute each
    first, second = vectors.orderBy("hour_ts").collect()
    assert first.speeds == [float(m) if m % 2 == 0 else -1.0 for m in range(60)] and (first.n_present, first.vehicles) == (30, 90)
    assert second.speeds[:3] == [60.0, -1.0, 62.0] and (second.n_present, second.vehicles) == (10, 30)
