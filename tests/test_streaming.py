"""Stream equals batch: ingest, quarantine and landing over several files, with a restart and replays."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadcast.operators import buckets as B
from roadcast.operators import features as Fe
from roadcast.operators import models as M
from roadcast.operators import records as R
from roadcast.sources import bucket_store as store
from roadcast.sources.tables import read_table
from roadcast.streaming import jobs as J
from roadcast.streaming import live as Lv


def _split_files(src: str, folder: str, n: int, order: list | str = "kafka_ts") -> list[str]:
    table = pq.read_table(src).sort_by(order)
    step = (table.num_rows + n - 1) // n
    paths = []
    for k in range(n):
        path = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, inbox):
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        target = f"{inbox}/{os.path.basename(p)}"
        with open(p, "rb") as fin, open(target, "wb") as fout:
            fout.write(fin.read())
        time.sleep(0.01)


# Broker partitions that lag behind each other, and a backlog read from its end: no record may count as too late.
@pytest.mark.parametrize("order", [[("kafka_partition", "ascending"), ("kafka_ts", "ascending")], [("kafka_ts", "descending")]])
def test_ingest_with_restart_equals_batch(spark, sf_small, scratch, order):
    parts = _split_files(f"{sf_small}/traffic_records.parquet", scratch, 4, order)
    inbox, root = f"{scratch}/inbox", f"{scratch}/out"
    _stage(parts[:2], inbox)
    stream = J.read_records_stream(spark, inbox, max_files_per_trigger=1)
    J.run_ingest(stream, f"{root}/store", f"{root}/quarantine", f"{root}/chk", available_now=True).awaitTermination()
    _stage(parts[2:], inbox)
    stream = J.read_records_stream(spark, inbox, max_files_per_trigger=1)
    J.run_ingest(stream, f"{root}/store", f"{root}/quarantine", f"{root}/chk", available_now=True).awaitTermination()

    records = read_table(spark, sf_small, "traffic_records")
    want = sorted(B.minute_totals(R.valid_readings(records)).collect())
    got = sorted(J.read_buckets(spark, f"{root}/store").select(*B.BUCKET_COLUMNS).collect())
    assert got == want
    rejected = sorted(R.rejected_messages(records).collect())
    assert sorted(J.read_quarantine(spark, f"{root}/quarantine").collect()) == rejected

    # Replaying a committed micro-batch writes nothing.
    some = spark.createDataFrame([("0005", None, 1, 1)], "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint")
    assert not store.write_delta(some, f"{root}/store", 0, "bucket_ts")

    # Compaction keeps what readers see; a second compaction is a no-op.
    assert J.compact_buckets(spark, f"{root}/store") > 0
    assert J.compact_buckets(spark, f"{root}/store") == 0
    assert sorted(J.read_buckets(spark, f"{root}/store").select(*B.BUCKET_COLUMNS).collect()) == want


def test_landing_and_sliding_ingest(spark, sf_small, scratch):
    parts = _split_files(f"{sf_small}/traffic_records.parquet", scratch, 3, [("kafka_partition", "ascending"), ("kafka_offset", "descending")])
    inbox, root = f"{scratch}/inbox", f"{scratch}/out"
    _stage(parts, inbox)
    records = read_table(spark, sf_small, "traffic_records")
    stream = J.read_records_stream(spark, inbox, max_files_per_trigger=1)
    J.run_raw_landing(stream, f"{root}/raw", f"{root}/chk_raw", available_now=True).awaitTermination()
    landed = J.read_landed(spark, f"{root}/raw")
    assert landed.count() == records.dropDuplicates(R.RECORD_KEY).count()
    stream = J.read_records_stream(spark, inbox, max_files_per_trigger=1)
    J.run_sliding_ingest(stream, f"{root}/windows", f"{root}/chk_win", available_now=True).awaitTermination()
    want = B.last_window_per_minute(B.sliding_window_totals(R.valid_readings(records)))
    assert sorted(J.read_last_windows(spark, f"{root}/windows").collect()) == sorted(want.collect())


def test_sliding_ingest_tells_new_readings_by_what_windows_need(spark, sf_small, scratch, monkeypatch):
    seen, new_records = [], J.new_records
    monkeypatch.setattr(J, "new_records", lambda stream: seen.append(stream.columns) or new_records(stream))
    stream = J.read_records_stream(spark, f"{sf_small}/traffic_records.parquet")
    J.run_sliding_ingest(stream, f"{scratch}/windows", f"{scratch}/chk", available_now=True).awaitTermination()
    assert seen == [["kafka_partition", "kafka_offset", "monitor_id", "speed", "ts"]]
    want = B.last_window_per_minute(B.sliding_window_totals(R.valid_readings(read_table(spark, sf_small, "traffic_records"))))
    assert sorted(J.read_last_windows(spark, f"{scratch}/windows").collect()) == sorted(want.collect())


def test_unfinished_attempt_is_not_read_and_compaction_ignores_newer_batches(spark, scratch, monkeypatch):
    schema = "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint"
    rows = spark.createDataFrame([("0005", 10, 1)], "monitor_id string, speed_sum bigint, vehicle_count bigint")
    rows = rows.selectExpr("monitor_id", "timestamp '2026-03-09 00:00:00' AS bucket_ts", "speed_sum", "vehicle_count")
    root = f"{scratch}/store"
    total = lambda: [r.speed_sum for r in J.read_buckets(spark, root).collect()]
    # A job that stopped before its commit: files lie there, but the batch is written again.
    rows.selectExpr("*", "date '2026-03-09' AS day").write.partitionBy("day").parquet(f"{root}/deltas/data/batch=0/attempt=stopped")
    assert store.write_delta(rows, root, 0, "bucket_ts") and total() == [10]
    read = store.read_store

    def write_meanwhile(*args):
        store.write_delta(rows, root, 1, "bucket_ts")
        return read(*args)

    monkeypatch.setattr(store, "read_store", write_meanwhile)
    assert store.compact(spark, root, ["monitor_id", "bucket_ts"], schema) == 1
    monkeypatch.undo()
    assert total() == [20]


@pytest.mark.parametrize("order", [[("kafka_partition", "ascending"), ("kafka_ts", "ascending")], [("kafka_ts", "descending")]])
def test_live_forecasts_equal_batch_for_any_order_and_after_a_restart(spark, sf_small, scratch, order):
    parts = _split_files(f"{sf_small}/traffic_records.parquet", scratch, 3, order)
    inbox, root = f"{scratch}/inbox", f"{scratch}/out"
    links, versions, weights = (read_table(spark, sf_small, name) for name in ("monitor_links", "model_versions", "model_weights"))
    for some in (parts[:1], parts[1:]):
        _stage(some, inbox)
        stream = J.read_records_stream(spark, inbox, max_files_per_trigger=1)
        Lv.run_live_forecasts(stream, links, versions, weights, f"{root}/live", f"{root}/chk", available_now=True).awaitTermination()
    series = B.minute_congestion(B.minute_totals(R.valid_readings(read_table(spark, sf_small, "traffic_records"))))
    fed = Fe.neighbor_series(links, series).select("target_id", "bucket_ts", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("ahead"))
    asks = fed.select("target_id", F.expr("bucket_ts + make_dt_interval(0, 0, ahead)").alias("anchor_ts")).distinct()
    scored = M.score(Fe.feature_vectors(asks, links, series), M.serving_models(versions, weights))
    want = sorted(scored.selectExpr("target_id", "anchor_ts", "version", "prediction", "prediction >= 4").collect())
    assert want and sorted(Lv.read_live_forecasts(spark, f"{root}/live").collect()) == want
