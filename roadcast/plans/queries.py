"""Named queries over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

They compose the operators with the scheduled jobs' default parameters; the
jobs themselves (training, forecasting, streaming ingest) are also callable
with other parameters from their own modules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import broker as Br
from roadcast.operators import buckets as B
from roadcast.operators import congestion as C
from roadcast.operators import evaluation as E
from roadcast.operators import features as Fe
from roadcast.operators import lateness as La
from roadcast.operators import models as M
from roadcast.operators import monitoring as Mo
from roadcast.operators import records as R
from roadcast.operators import store_log as S
from roadcast.operators.requests import parse_requests as _parse_requests
from roadcast.plans import forecasting as Fc
from roadcast.plans import shared_model as Sh
from roadcast.plans import training as Tr
from roadcast.plans.migration import migrate_old_store as _migrate
from roadcast.plans.inputs import (
    FORECAST_HOURS,
    FULL_SPAN,
    HOURLY_SPAN,
    RECORD_DAYS,
    RUN_TIME,
    SCAN_DAY,
    SCAN_TARGET,
    Inputs,
)
from roadcast.session import fresh_path
from roadcast.sources.kv_store import kv_export_files
from roadcast.sources.tables import table_path
from roadcast.sources import bucket_store as BS
from roadcast.streaming import jobs as J
from roadcast.streaming import live as Lv

# ---------------------------------------------------------------- records


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).readings


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rejects_only(Inputs(spark, data_dir).classified)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_messages(Inputs(spark, data_dir).records)


def republish_canonical_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming publisher over the records into a Parquet folder and reads it back."""
    out = fresh_path(spark, "republish")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_republish(stream, f"{out}/checkpoint", out_path=f"{out}/messages", available_now=True).awaitTermination()
    return J.read_messages(spark, f"{out}/messages")


# ---------------------------------------------------------------- buckets


def minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).minute_totals


def sliding_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sliding_window_totals(Inputs(spark, data_dir).readings)


def ingest_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the records through the ingest job into a fresh bucket store and reads the store."""
    out = fresh_path(spark, "ingest")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_ingest(stream, f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_buckets(spark, f"{out}/store").select(*B.BUCKET_COLUMNS)


def compact_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests, compacts every day of the store (twice, the second a no-op) and reads it back."""
    out = fresh_path(spark, "compact")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_ingest(stream, f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint", available_now=True).awaitTermination()
    J.compact_buckets(spark, f"{out}/store")
    J.compact_buckets(spark, f"{out}/store")
    return J.read_buckets(spark, f"{out}/store").select(*B.BUCKET_COLUMNS, "day")


def ingest_sliding_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "sliding")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_sliding_ingest(stream, f"{out}/store", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_last_windows(spark, f"{out}/store")


def stream_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "quarantine")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_quarantine(stream, f"{out}/table", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_quarantine(spark, f"{out}/table")


def land_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "landing")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_raw_landing(stream, f"{out}/table", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_landed(spark, f"{out}/table")


def stream_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "message_rate")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_message_rate(stream, f"{out}/updates", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_message_rate(spark, f"{out}/updates")


def stream_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the records through the lag monitor and reads each partition's lag after every five seconds of arrivals."""
    out = fresh_path(spark, "partition_lag")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_partition_lag(stream, f"{out}/arrivals", f"{out}/checkpoint", available_now=True).awaitTermination()
    return J.read_partition_lag(spark, f"{out}/arrivals")


def stream_congestion_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the records through live forecasting and reads the forecasts as they stand at the end."""
    inp, out = Inputs(spark, data_dir), fresh_path(spark, "live_forecasts")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    Lv.run_live_forecasts(
        stream, inp.links, inp.versions, inp.weights, f"{out}/forecasts", f"{out}/checkpoint", available_now=True
    ).awaitTermination()
    return Lv.read_live_forecasts(spark, f"{out}/forecasts")


def stream_minute_totals_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "watermarked")
    stream = J.read_records_stream(spark, table_path(data_dir, "traffic_records"))
    J.run_watermarked_minutes(stream, f"{out}/table", f"{out}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{out}/table")


def export_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renders the buckets as key-value triples, delivered to files, and reads the files back."""
    out = fresh_path(spark, "kv_export")
    kv_export_files(S.export_kv(Inputs(spark, data_dir).minute_totals), out)
    return spark.read.parquet(out)


def minute_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).minute_congestion


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.hourly_congestion(Inputs(spark, data_dir).readings)


# ---------------------------------------------------------------- old store


def import_store_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the old store's minute series into a bucket store by day, quarantines malformed entries, and reads the store."""
    writes = Inputs(spark, data_dir).store_writes
    out = fresh_path(spark, "import")
    BS.write_delta(S.import_store_series(writes), f"{out}/store", 0, "bucket_ts")
    S.store_series_rejects(writes).write.parquet(f"{out}/quarantine")
    return J.read_buckets(spark, f"{out}/store").select(*B.BUCKET_COLUMNS)


def store_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store's series entries whose winning value is malformed, from the quarantine that the import writes."""
    out = fresh_path(spark, "import")
    S.store_series_rejects(Inputs(spark, data_dir).store_writes).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def migrate_old_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the old store into fresh tables and accounts for its entries."""
    return _migrate(spark, Inputs(spark, data_dir).store_writes, fresh_path(spark, "migration"))


def combined_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).series


def scan_day_series(spark: SparkSession, data_dir: str, day: str = SCAN_DAY, target: str = SCAN_TARGET) -> DataFrame:
    inp = Inputs(spark, data_dir)
    wanted = inp.links.filter(F.col("target_id") == target).select(F.col("neighbor_id").alias("monitor_id"))
    return B.scan_day(inp.series, day, wanted)


def store_series_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.store_series_conflicts(Inputs(spark, data_dir).store_writes)


def store_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return S.store_model_registry(inp.store_writes, inp.versions)


def store_forecasts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.store_forecasts_latest(Inputs(spark, data_dir).store_writes)


# ---------------------------------------------------------------- features


def training_anchors(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, hours: int = 1) -> DataFrame:
    return Fe.training_anchors(Inputs(spark, data_dir).links, run_time, hours)


def neighbor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Fe.neighbor_series(inp.links, inp.series)


def lagged_speeds(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, hours: int = 1) -> DataFrame:
    inp = Inputs(spark, data_dir)
    anchors = Fe.training_anchors(inp.links, run_time, hours).select("target_id", "anchor_ts")
    return Fe.lagged_speeds(anchors, inp.links, Fe.within(inp.series, run_time - dt.timedelta(hours=hours), run_time))


def feature_vectors(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, hours: int = 1) -> DataFrame:
    inp = Inputs(spark, data_dir)
    anchors = Fe.training_anchors(inp.links, run_time, hours).select("target_id", "anchor_ts")
    first = run_time - dt.timedelta(minutes=60 * hours - Fe.LAGS)
    vectors = Fe.feature_vectors(anchors, inp.links, inp.series, window=(first, run_time))
    return vectors.withColumn("n_present", Fe.present_count(F.col("features")))


def labeled_anchors(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, hours: int = 1, gap: int = 0
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    first = run_time - dt.timedelta(minutes=60 * hours - Fe.LAGS)
    return Fe.labeled_anchors(inp.series, inp.links, first, run_time, gap)


def training_examples(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, hours: int = 1, gap: int = 0) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Tr.examples_for_run(inp.series, inp.links, run_time, hours, gap)


def training_examples_drifting(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Fe.training_examples_drifting(inp.series, inp.links, run_time)


def training_examples_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    hourly = B.hourly_series(inp.series)
    return Fe.training_examples(hourly, inp.links, HOURLY_SPAN[0], HOURLY_SPAN[1], step=Fe.HOUR)


def training_examples_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Fe.training_examples(inp.series, inp.links, FULL_SPAN[0], FULL_SPAN[1])


def hourly_speed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hourly_speed_vectors(Inputs(spark, data_dir).series)


# ---------------------------------------------------------------- models


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.split_examples(training_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("target_id", "anchor_ts", "is_train")


def trainable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trainable_targets(_split(spark, data_dir))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return M.current_models(inp.versions, inp.weights)


def accept_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accept_models(Inputs(spark, data_dir).versions)


def model_weight_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return M.weight_integrity(inp.versions, inp.weights)


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    scored = M.score(_split(spark, data_dir), M.serving_models(inp.versions, inp.weights))
    return scored.select("target_id", "anchor_ts", "label", "is_train", "version", "prediction")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy_by_target(score_examples(spark, data_dir)).select(
        "target_id", "version", "n_test", "n_correct", "accuracy"
    )


def fit_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    trainable = M.trainable_targets(split).filter("trainable").select("target_id")
    return M.fit_models(split.filter("is_train").join(trainable, "target_id", "left_semi"))


def train_speed_models(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Runs the training job into a fresh output folder and returns this run's metrics."""
    inp = Inputs(spark, data_dir)
    out = fresh_path(spark, "training")
    return Tr.train_speed_models(spark, inp.series, inp.links, run_time, out).select(
        "target_id", "version", "n_train", "n_test", "accuracy", "published"
    )


def train_speed_models_spark_ml(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Trains every target in a fit of its own, and compares the models with those that are fitted together."""
    inp = Inputs(spark, data_dir)
    return Tr.compare_single_fits(spark, inp.series, inp.links, run_time, fresh_path(spark, "training_apart"))


def retrain_and_forecast(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME, targets: list[str] | None = None
) -> DataFrame:
    """Trains ``targets``, publishes what scores above zero, and answers all requests with each target's newest saved model."""
    inp = Inputs(spark, data_dir)
    out = fresh_path(spark, "retraining")
    Tr.train_speed_models(spark, inp.series, inp.links, run_time, out, targets=targets)
    versions = inp.versions.unionByName(Tr.read_registry(spark, out), allowMissingColumns=True)
    weights = inp.weights.unionByName(Tr.read_weights(spark, out), allowMissingColumns=True)
    return Fc.run_forecast_job(spark, inp.requests, inp.links, inp.series, versions, weights, out)


def train_speed_models_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = training_examples_hourly(spark, data_dir)
    out = fresh_path(spark, "training_hourly")
    version = HOURLY_SPAN[1].strftime("%Y%m%d%H%M%S")
    metrics = Tr.train_and_evaluate(spark, examples, out, version, HOURLY_SPAN[1])
    return metrics.select("target_id", "n_train", "n_test", "accuracy")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on each day of models that saw only the one or three days before it."""
    days = (FULL_SPAN[0].date() + dt.timedelta(days=1), FULL_SPAN[1].date())
    return Tr.walk_forward(spark, training_examples_full_span(spark, data_dir), days, [1, 3], fresh_path(spark, "walk_forward"))


def promote_best_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers each target's best version on data newer than all of its versions."""
    inp = Inputs(spark, data_dir)
    examples = training_examples_full_span(spark, data_dir)
    return Tr.promote_best_versions(spark, examples, inp.versions, inp.weights, fresh_path(spark, "promotion"))


def train_by_lead_time(
    spark: SparkSession, data_dir: str, split_at: dt.datetime = RUN_TIME, leads: tuple[int, ...] = (0, 1, 5, 15, 30)
) -> DataFrame:
    """How well congestion can be forecast so many minutes ahead, with a model per target and lead time."""
    inp = Inputs(spark, data_dir)
    return Tr.train_by_lead_time(spark, inp.series, inp.links, FULL_SPAN, split_at, list(leads), fresh_path(spark, "lead_times"))


def train_shared_model(spark: SparkSession, data_dir: str, split_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Trains one model for all targets, compares it with their own, and forecasts with it where there is none."""
    inp, out = Inputs(spark, data_dir), fresh_path(spark, "shared_model")
    own = M.serving_models(inp.versions, inp.weights)
    compared = Sh.train_shared_model(spark, training_examples_full_span(spark, data_dir), own, split_at, out)
    Sh.forecast_without_own_model(spark, inp.requests, inp.links, inp.series, own, out)
    return compared


def model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each current model beats the guess that its road stays as last seen, judged on data newer than the model."""
    inp = Inputs(spark, data_dir)
    scored = M.score(training_examples_full_span(spark, data_dir), M.serving_models(inp.versions, inp.weights))
    trained = current_models(spark, data_dir).select("target_id", "trained_at")
    return E.model_skill(scored.join(trained, "target_id").filter("trained_at < anchor_ts"), inp.series)


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often late data would have changed a live forecast, per target and day."""
    inp = Inputs(spark, data_dir)
    examples, models = training_examples_full_span(spark, data_dir), M.serving_models(inp.versions, inp.weights)
    return La.late_data_impact(examples, inp.links, inp.readings, inp.store_writes, models)


def label_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.label_class_distribution(training_examples(spark, data_dir))


def feature_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.feature_missing_rate(training_examples(spark, data_dir))


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.majority_class_baseline(_split(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(score_examples(spark, data_dir))


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.per_class_precision_recall(score_examples(spark, data_dir))


def model_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_drift_check(current_models(spark, data_dir), holdout_accuracy(spark, data_dir))


# ---------------------------------------------------------------- forecasts


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _parse_requests(inp.requests, inp.links)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Fc.serving_features(_parse_requests(inp.requests, inp.links), inp.links, inp.series)


def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the prediction job (writing its outputs to a fresh folder) and returns its forecasts."""
    inp = Inputs(spark, data_dir)
    out = fresh_path(spark, "forecast")
    return Fc.run_forecast_job(spark, inp.requests, inp.links, inp.series, inp.versions, inp.weights, out)


def forecast_with_promoted_models(spark: SparkSession, data_dir: str, promoted_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Registers all models, promotes each target's best at ``promoted_at``, and answers every request with the model of its time."""
    inp, out = Inputs(spark, data_dir), fresh_path(spark, "registry")
    Fc.register_trained(spark, inp.versions, inp.weights, out)
    Fc.promote_at(spark, training_examples_full_span(spark, data_dir), inp.versions, inp.weights, promoted_at, out, f"{out}/promotion")
    return Fc.run_registered_forecasts(spark, inp.requests, inp.links, inp.series, inp.weights, out, f"{out}/served")


def forecast_all_targets_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    anchors = Fe.anchor_grid(Fe.targets_of(inp.links), FORECAST_HOURS[0], FORECAST_HOURS[1], Fe.HOUR)
    asks = anchors.withColumn("as_ts", F.col("anchor_ts"))
    features = Fe.feature_vectors(asks, inp.links, inp.series)
    return Fc.predict_requests(features, M.serving_models(inp.versions, inp.weights)).select(
        "target_id", "as_ts", "version", "speed_class", "is_clear"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return E.forecast_backtest(S.store_forecasts_latest(inp.store_writes), inp.series)


def forecast_store_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the prediction job for every day of requests and reads the forecast store as the runs leave it."""
    inp = Inputs(spark, data_dir)
    out = fresh_path(spark, "daily_forecasts")
    Fc.run_daily_forecasts(spark, inp.requests, inp.links, inp.series, inp.versions, inp.weights, out)
    return Fc.read_daily_forecasts(spark, out)


def merge_forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    old = S.store_forecasts_latest(inp.store_writes)
    run = Fc.forecast_congestion(inp.requests, inp.links, inp.series, inp.versions, inp.weights)
    out = fresh_path(spark, "forecast_store")
    E.merge_forecasts(old, run).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- road analytics


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.congestion_episodes(Inputs(spark, data_dir).minute_congestion)


def congestion_profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.congestion_profile_by_hour(Inputs(spark, data_dir).minute_congestion)


def daily_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_speed_summary(Inputs(spark, data_dir).minute_congestion)


def rolling_15min_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rolling_speed(Inputs(spark, data_dir).minute_congestion, 15)


def verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.verdict_flips(Inputs(spark, data_dir).minute_congestion)


def road_congestion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.road_congestion_share(inp.minute_congestion, inp.monitors)


def top_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_congested_monitors(Inputs(spark, data_dir).minute_congestion, 10)


def vehicle_volume_by_road_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.vehicle_volume_by_road_hour(inp.series, inp.monitors)


# ---------------------------------------------------------------- broker and sensor health


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Br.redelivery_report(Inputs(spark, data_dir).records)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Br.offset_gaps(Inputs(spark, data_dir).records)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Br.late_readings(Inputs(spark, data_dir).readings)


def event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Br.event_lag_quantiles(Inputs(spark, data_dir).readings)


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.speed_quantiles(Inputs(spark, data_dir).readings)


def distinct_monitors_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.distinct_monitors_per_hour(Inputs(spark, data_dir).readings)


def monitor_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.monitor_daily_health(Inputs(spark, data_dir).readings)


def silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.silent_monitors(inp.readings, inp.monitors, *RECORD_DAYS)


def unknown_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.unknown_monitors(inp.readings, inp.monitors)


def retired_monitor_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.retired_monitor_traffic(inp.readings, inp.monitors)


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.dangling_links(inp.links, inp.monitors)
