"""The prediction job: validate requests, build serving features, score with current models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.scoring import predict
from roadcast.functions.speed import is_clear
from roadcast.operators import features as Fe
from roadcast.operators import models as M
from roadcast.operators import registry as Re
from roadcast.operators.requests import parse_requests
from roadcast.plans import training as Tr
from roadcast.session import new_id
from roadcast.sources.files import path_exists


def serving_features(parsed: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """Features of each distinct valid (target, time): the three minutes before the request minute."""
    asks = parsed.filter("valid").select("target_id", "as_ts").distinct()
    anchors = asks.withColumn("anchor_ts", F.date_trunc("minute", "as_ts"))
    return Fe.feature_vectors(anchors, links, series).select("target_id", "as_ts", "anchor_ts", "features")


def predict_requests(features: DataFrame, models: DataFrame) -> DataFrame:
    """Prediction per (target, time); targets without a model get nulls."""
    scored = M.score(features, models, how="left")
    return scored.select("target_id", "as_ts", "version", F.col("prediction").alias("speed_class")).withColumn(
        "is_clear", is_clear(F.col("speed_class"))
    )


def forecast_congestion(
    requests: DataFrame, links: DataFrame, series: DataFrame, versions: DataFrame, weights: DataFrame
) -> DataFrame:
    parsed = parse_requests(requests, links)
    answers = predict_requests(serving_features(parsed, links, series), M.serving_models(versions, weights))
    valid = parsed.filter("valid").select("request_id", "target_id", "as_ts")
    return valid.join(answers, ["target_id", "as_ts"], "left").select(
        "request_id", "target_id", "as_ts", "version", "speed_class", "is_clear"
    )


def run_forecast_job(
    spark: SparkSession,
    requests: DataFrame,
    links: DataFrame,
    series: DataFrame,
    versions: DataFrame,
    weights: DataFrame,
    out_root: str,
) -> DataFrame:
    """Write rejects, this run's forecasts (newest run wins on read) and targets without a model."""
    run = new_id()
    parsed = parse_requests(requests, links)
    parsed_path = f"{out_root}/requests/run={run}"
    parsed.write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    answers = predict_requests(serving_features(parsed, links, series), M.serving_models(versions, weights))
    result = parsed.filter("valid").select("request_id", "target_id", "as_ts").join(answers, ["target_id", "as_ts"], "left")
    result = result.select("request_id", "target_id", "as_ts", "version", "speed_class", "is_clear")
    result_path = f"{out_root}/forecasts/run={run}"
    result.withColumn("run_ts", F.current_timestamp()).write.parquet(result_path)
    out = spark.read.parquet(result_path)
    out.filter(F.col("version").isNull()).select("target_id").distinct().write.parquet(f"{out_root}/no_model/run={run}")
    return out.drop("run_ts")


def read_forecast_store(spark: SparkSession, out_root: str) -> DataFrame:
    """Stored forecasts, the newest run per request time and target winning."""
    runs = spark.read.parquet(f"{out_root}/forecasts").filter(F.col("speed_class").isNotNull())
    latest = runs.groupBy(F.col("as_ts").alias("as_of"), "target_id").agg(
        F.max(F.struct("run_ts", "speed_class", "is_clear")).alias("r")
    )
    return latest.select("as_of", "target_id", F.col("r.speed_class").alias("speed_class"), F.col("r.is_clear").alias("is_clear"))


def run_daily_forecasts(
    spark: SparkSession, requests: DataFrame, links: DataFrame, series: DataFrame, versions: DataFrame, weights: DataFrame, out_root: str
) -> None:
    """Answer each day's requests with the models trained by the end of that day, and append the answers to the store.

    All days in ``requests`` are handled at once; a scheduled run passes one day's. Targets
    without a model by then are reported in ``no_model``.
    """
    run = new_id()
    parsed = parse_requests(requests, links, keep=("requested_at",)).filter("valid")
    asks = parsed.select("target_id", "as_ts", F.to_date("requested_at").alias("run_date"), "valid").distinct()
    asks.write.parquet(f"{out_root}/asks/run={run}")
    asks = spark.read.parquet(f"{out_root}/asks/run={run}")
    usable = M.usable_versions(versions, weights).select(*M.MODEL_KEY, "trained_at")
    served = (
        asks.select("target_id", "run_date").distinct().join(usable, "target_id", "left")
        .groupBy("target_id", "run_date")
        .agg(F.max(F.when(F.col("trained_at") < F.date_add("run_date", 1).cast("timestamp"), F.struct("trained_at", "version")))["version"].alias("version"))
    )
    served.filter("version is null").select("target_id", "run_date").write.parquet(f"{out_root}/no_model/run={run}")
    matrices = M.weight_matrices(weights.join(usable, M.MODEL_KEY, "left_semi"), M.MODEL_KEY)
    answers = (
        serving_features(asks, links, series).join(asks, ["target_id", "as_ts"])
        .join(served.join(matrices, M.MODEL_KEY), ["target_id", "run_date"])
        .withColumn("speed_class", predict(F.col("W"), F.col("features")))
    )
    answers.select(F.col("as_ts").alias("as_of"), "target_id", "run_date", "version", "speed_class").write.parquet(f"{out_root}/daily/run={run}")


def read_daily_forecasts(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest day's forecast per request time and target, in whatever order, and however often, the days were run."""
    latest = spark.read.parquet(f"{out_root}/daily").groupBy("as_of", "target_id").agg(F.max(F.struct("run_date", "version", "speed_class")).alias("r"))
    return latest.select("as_of", "target_id", "r.*").withColumn("is_clear", is_clear(F.col("speed_class")))


def register_trained(spark: SparkSession, versions: DataFrame, weights: DataFrame, registry_root: str) -> None:
    """Add every usable version that the registry lacks, in service from its training on."""
    known = read_changes(spark, registry_root).where("NOT promoted").select(*M.MODEL_KEY)
    Re.trained_changes(versions, weights).join(known, M.MODEL_KEY, "left_anti").write.mode("append").parquet(f"{registry_root}/changes")


def read_changes(spark: SparkSession, registry_root: str) -> DataFrame:
    path = f"{registry_root}/changes"
    return spark.read.schema(Re.CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], Re.CHANGES)


def promote_at(
    spark: SparkSession, examples: DataFrame, versions: DataFrame, weights: DataFrame, at: dt.datetime, registry_root: str, out_root: str
) -> None:
    """Put each target's best version into service from ``at`` on, judged by what was known then. Earlier periods stay as they are."""
    trained = versions.filter(F.col("trained_at") <= F.lit(at))
    compared = Tr.promote_best_versions(spark, examples.filter(F.col("anchor_ts") < F.lit(at)), trained, weights, out_root)
    best = compared.select("target_id", F.col("best_version").alias("version"))
    changes = Re.promotions(read_changes(spark, registry_root), best, at)
    changes.write.parquet(f"{out_root}/promotions")
    spark.read.parquet(f"{out_root}/promotions").write.mode("append").parquet(f"{registry_root}/changes")


def run_registered_forecasts(
    spark: SparkSession, requests: DataFrame, links: DataFrame, series: DataFrame, weights: DataFrame, registry_root: str, out_root: str
) -> DataFrame:
    """Answer each valid request with the model that was in service when it was asked.

    Requests from before a target's first model get nulls and are reported in ``unanswered``.
    """
    parsed = parse_requests(requests, links, keep=("requested_at",)).filter("valid")
    asked = Re.in_service(parsed, Re.service_periods(read_changes(spark, registry_root)), "requested_at").withColumnRenamed("in_service", "version")
    asked.write.parquet(f"{out_root}/asked")
    asked = spark.read.parquet(f"{out_root}/asked")
    models = M.weight_matrices(weights.join(asked.select(*M.MODEL_KEY).distinct(), M.MODEL_KEY, "left_semi"), M.MODEL_KEY)
    questions = asked.filter("version IS NOT NULL").select("target_id", "as_ts", "version").distinct()
    answers = (
        serving_features(asked, links, series).join(questions, ["target_id", "as_ts"]).join(models, M.MODEL_KEY)
        .select("target_id", "as_ts", "version", predict(F.col("W"), F.col("features")).alias("speed_class"))
    )
    forecasts = asked.join(answers, ["target_id", "as_ts", "version"], "left").select(
        "request_id", "target_id", "as_ts", "requested_at", "version", "in_service_since", "speed_class", is_clear(F.col("speed_class")).alias("is_clear")
    )
    forecasts.write.parquet(f"{out_root}/forecasts")
    forecasts = spark.read.parquet(f"{out_root}/forecasts")
    forecasts.filter("version IS NULL").select("request_id", "target_id", "requested_at").write.parquet(f"{out_root}/unanswered")
    return forecasts
