"""One model for all targets, which also forecasts for those that have no model of their own.

Outputs under ``out_root``: ``models`` (the weights), ``forecasts`` (by request time and target).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.scoring import predict
from roadcast.functions.speed import is_clear
from roadcast.operators import models as M
from roadcast.operators.requests import parse_requests
from roadcast.plans.forecasting import serving_features

def _keyed(rows: DataFrame) -> DataFrame:
    """All rows under the one key of the shared model."""
    return rows.withColumn("model", F.lit("shared"))


def _predicted(rows: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add the shared model's prediction; null without a model."""
    return _keyed(rows).join(matrix, "model", "left").withColumn("shared", predict(F.col("W"), F.col("features"))).drop("W", "model")


def train_shared_model(spark: SparkSession, examples: DataFrame, own_models: DataFrame, split_at: dt.datetime, out_root: str) -> DataFrame:
    """Fit one model on all examples before ``split_at``; per target, compare it with the target's own model on the later ones."""
    path = f"{out_root}/examples"
    examples.write.parquet(path)
    examples = spark.read.parquet(path)
    train, test = examples.filter(F.col("anchor_ts") < F.lit(split_at)), examples.filter(F.col("anchor_ts") >= F.lit(split_at))
    M.fit_models(_keyed(train), keys=("model",)).write.parquet(f"{out_root}/models")
    scored = M.score(_predicted(test, read_shared_model(spark, out_root)), own_models, how="left")
    hit = lambda column: F.avg((F.col(column) == F.col("label")).cast("int"))
    tested = scored.groupBy("target_id").agg(
        F.count("*").alias("n_test"), hit("shared").alias("shared_accuracy"), F.max("version").alias("own_version"), hit("prediction").alias("own_accuracy")
    )
    trained = train.groupBy("target_id").agg(F.count("*").alias("n_train"))
    return tested.join(trained, "target_id", "left").fillna(0, ["n_train"]).select("target_id", "n_train", "n_test", "shared_accuracy", "own_version", "own_accuracy")


def read_shared_model(spark: SparkSession, out_root: str) -> DataFrame:
    return M.weight_matrices(spark.read.parquet(f"{out_root}/models"), ["model"])


def forecast_without_own_model(spark: SparkSession, requests: DataFrame, links: DataFrame, series: DataFrame, own_models: DataFrame, out_root: str) -> DataFrame:
    """Answer valid requests for targets without a model by the shared one, and store the answers by request time and target."""
    asked = parse_requests(requests, links).filter("valid").join(own_models.select("target_id"), "target_id", "left_anti")
    answers = _predicted(serving_features(asked, links, series), read_shared_model(spark, out_root))
    answers.select(F.col("as_ts").alias("as_of"), "target_id", F.col("shared").alias("speed_class"), is_clear(F.col("shared")).alias("is_clear")).write.parquet(f"{out_root}/forecasts")
    return spark.read.parquet(f"{out_root}/forecasts")
