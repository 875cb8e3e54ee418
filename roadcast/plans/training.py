"""The training job: examples, seeded split, one model per target, evaluation, publication.

Outputs under ``out_root`` (nothing is ever deleted; every run writes new folders):

- ``models/run=<run>/`` the weights of each fitted model, by target and version;
- ``metrics/run=<run>/`` this run's accuracy per trained target;
- ``registry/run=<run>/`` published versions (accuracy above zero);
- ``skipped/run=<run>/`` targets without a training or a held-out example.

Run names rise with time. A target and version that several runs have written is that of the newest run, for
weights and registry alike, and the metrics are those of the newest run: training again replaces what was there.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions.scoring import predict
from roadcast.functions.speed import is_clear
from roadcast.operators import features as Fe
from roadcast.operators import fitting
from roadcast.operators import models as M
from roadcast.session import new_id

MIN_ACCURACY = 0.0


def new_run() -> str:
    """A name that sorts after those of all earlier runs."""
    return f"{time.time_ns():020d}-{new_id()}"


def _newest_runs(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For each of ``keys`` (for all rows, if there are none) what its newest run wrote."""
    rows = spark.read.option("basePath", path).parquet(path).withColumn("run", F.col("run").cast("string"))
    newest = F.max("run").over(Window.partitionBy(*keys)) if keys else F.lit(rows.agg(F.max("run")).first()[0])
    return rows.withColumn("_newest", newest).filter("run = _newest").drop("run", "_newest")


def examples_for_run(series: DataFrame, links: DataFrame, run_time: dt.datetime, hours: int = 1, gap: int = 0) -> DataFrame:
    """Minute-step examples whose anchors lie in the look-back (T - 57 min .. T for one hour)."""
    first = run_time - dt.timedelta(minutes=60 * hours - Fe.LAGS)
    return Fe.training_examples(series, links, first, run_time, gap=gap)


def train_and_evaluate(
    spark: SparkSession,
    examples: DataFrame,
    out_root: str,
    version: str,
    trained_at: dt.datetime,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Split, fit per trainable target, save weights, evaluate from the saved weights, publish.

    Returns the metrics of this run: target_id, version, n_train, n_test, accuracy, published.
    """
    run = new_run()
    split, trainable = _split_for_training(spark, examples, out_root, run, version)
    train_rows = split.filter("is_train").join(trainable.select("target_id"), "target_id", "left_semi")
    return _evaluate_and_publish(spark, split, trainable, M.fit_models(train_rows), out_root, run, version, trained_at, min_accuracy)


def _split_for_training(spark: SparkSession, examples: DataFrame, out_root: str, run: str, version: str) -> tuple[DataFrame, DataFrame]:
    """The split examples as saved, and the counts of trainable targets; the others are reported in ``skipped``."""
    split_path = f"{out_root}/examples/run={run}"
    M.split_examples(examples).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    counts = M.trainable_targets(split)
    counts.filter(~F.col("trainable")).withColumn("version", F.lit(version)).write.parquet(f"{out_root}/skipped/run={run}")
    return split, counts.filter("trainable")


def _evaluate_and_publish(
    spark: SparkSession, split: DataFrame, trainable: DataFrame, weights: DataFrame, out_root: str, run: str, version: str,
    trained_at: dt.datetime, min_accuracy: float,
) -> DataFrame:
    """Save fitted weights, measure the saved models on the held-out rows, and register those above ``min_accuracy``."""
    models_path = f"{out_root}/models/run={run}"
    weights.withColumn("version", F.lit(version)).write.parquet(models_path)
    saved = spark.read.parquet(models_path)
    matrices = M.weight_matrices(saved, M.MODEL_KEY)
    scored = M.score(split.filter(~F.col("is_train")), matrices)
    acc = M.accuracy_by_target(scored)
    metrics = (
        trainable.join(acc.select("target_id", "accuracy"), "target_id", "left")
        .select(
            "target_id",
            F.lit(version).alias("version"),
            "n_train",
            "n_test",
            F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        )
        .withColumn("published", F.col("accuracy") > F.lit(min_accuracy))
    )
    metrics_path = f"{out_root}/metrics/run={run}"
    metrics.write.parquet(metrics_path)
    metrics = spark.read.parquet(metrics_path)
    published = metrics.filter("published").select(
        "target_id",
        "version",
        F.lit(trained_at).alias("trained_at"),
        "accuracy",
        "n_train",
        "n_test",
        F.lit(models_path).alias("model_path"),
    )
    published.write.parquet(f"{out_root}/registry/run={run}")
    return metrics


def train_speed_models(
    spark: SparkSession, series: DataFrame, links: DataFrame, run_time: dt.datetime, out_root: str, hours: int = 1, gap: int = 0,
    targets: list[str] | None = None,
) -> DataFrame:
    """Train the models of ``targets`` (default: every target of ``links``) on the look-back before ``run_time``."""
    if targets is not None:
        links = links.filter(F.col("target_id").isin(targets))
    version = run_time.strftime("%Y%m%d%H%M%S")
    examples = examples_for_run(series, links, run_time, hours, gap)
    return train_and_evaluate(spark, examples, out_root, version, run_time)


def read_registry(spark: SparkSession, out_root: str) -> DataFrame:
    """Published versions, each as its newest run left it: one that scored zero when trained again is published no more."""
    metrics = _newest_runs(spark, f"{out_root}/metrics", M.MODEL_KEY).filter("published").select(*M.MODEL_KEY)
    return _newest_runs(spark, f"{out_root}/registry", M.MODEL_KEY).join(metrics, M.MODEL_KEY, "left_semi")


def read_weights(spark: SparkSession, out_root: str) -> DataFrame:
    """The weights of all models that training runs saved under ``out_root``: target_id, version, speed_class, weights."""
    return _newest_runs(spark, f"{out_root}/models", M.MODEL_KEY).select("target_id", "version", "speed_class", "weights")


def read_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """The metrics of the newest run."""
    return _newest_runs(spark, f"{out_root}/metrics", [])


def compare_single_fits(
    spark: SparkSession, series: DataFrame, links: DataFrame, run_time: dt.datetime, out_root: str, hours: int = 1, gap: int = 0
) -> DataFrame:
    """Train each target's model in a fit of its own, and compare it with the one from the fit of all targets.

    The single models, with their weights, metrics and registry, go to ``out_root``/apart, Spark ML's own files
    among them; those of the joint fit to ``out_root``/together. Returns the metrics of the single models with both models' log-loss
    on the training rows, how often they agree on held-out rows, how far their weights differ (apart
    from what shifts all classes alike), and how long it took to fit all targets each way.
    """
    apart, together, run = f"{out_root}/apart", f"{out_root}/together", new_run()
    version = run_time.strftime("%Y%m%d%H%M%S")
    split, trainable = _split_for_training(spark, examples_for_run(series, links, run_time, hours, gap), apart, run, version)
    train_rows = split.filter("is_train").join(trainable.select("target_id"), "target_id", "left_semi")
    by_target = f"{apart}/training_rows/run={run}"
    writers = spark.sparkContext.defaultParallelism  # without a number, small tables go to one task, which writes folder after folder
    train_rows.select("target_id", "features", "label").repartition(writers, "target_id").write.partitionBy("target_id").parquet(by_target)
    targets = [row.target_id for row in trainable.select("target_id").orderBy("target_id").collect()]

    started = time.monotonic()
    joint = M.fit_models(train_rows)
    between = time.monotonic()
    single = fitting.fit_apart(spark, by_target, targets, f"{apart}/spark_ml/run={run}")
    seconds = {"fit_seconds": time.monotonic() - between, "ref_fit_seconds": between - started}

    metrics = _evaluate_and_publish(spark, split, trainable, single, apart, run, version, run_time, MIN_ACCURACY)
    reference = _evaluate_and_publish(spark, split, trainable, joint, together, run, version, run_time, MIN_ACCURACY)
    own, other = read_weights(spark, apart), read_weights(spark, together)
    losses = [fitting.mean_log_loss(train_rows, weights, ["target_id"]) for weights in (own, other)]
    models = M.weight_matrices(own, ["target_id"]).join(M.weight_matrices(other, ["target_id"]).withColumnRenamed("W", "V"), "target_id")
    features = F.col("features")
    agreement = split.filter("NOT is_train").join(models, "target_id").groupBy("target_id").agg(
        F.avg((predict(F.col("W"), features) == predict(F.col("V"), features)).cast("int")).alias("same_predictions")
    )
    by_slot = lambda weights, name: weights.select("target_id", "speed_class", F.posexplode("weights").alias("slot", name))
    place = Window.partitionBy("target_id", "slot")
    difference = by_slot(own, "w").join(by_slot(other, "v"), ["target_id", "speed_class", "slot"]).withColumn("d", F.col("w") - F.col("v"))
    gaps = difference.withColumn("d", F.abs(F.col("d") - F.avg("d").over(place))).groupBy("target_id").agg(F.max("d").alias("weight_gap"))
    joined = metrics.join(reference.select("target_id", F.col("accuracy").alias("ref_accuracy")), "target_id")
    for table in (losses[0], losses[1].withColumnRenamed("log_loss", "ref_log_loss"), agreement, gaps):
        joined = joined.join(table, "target_id")
    return joined.select(
        *M.MODEL_KEY, "n_train", "n_test", "accuracy", "published", "log_loss", "ref_accuracy", "ref_log_loss", "same_predictions", "weight_gap",
        *[F.lit(value).alias(name) for name, value in seconds.items()],
    )


def walk_forward(
    spark: SparkSession, examples: DataFrame, days: tuple[dt.date, dt.date], lookback_days: list[int], out_root: str
) -> DataFrame:
    """Evaluate by day: for each target, day and look-back, fit on the days before and predict that day.

    An example trains the models of the days after it that still look back to it, so
    nothing of a day or later reaches the model tested on it. Weights are saved under
    ``out_root`` and the accuracy is that of the saved ones. Days without training or test
    rows are reported in ``skipped``.
    """
    fold = ["target_id", "day", "lookback_hours"]
    path = f"{out_root}/examples"
    examples.select("target_id", "anchor_ts", "features", "label").write.parquet(path)
    dated = spark.read.parquet(path).withColumn("on", F.to_date("anchor_ts"))
    lookbacks = F.explode(F.array(*[F.lit(n) for n in lookback_days]))
    in_span = F.col("day").between(*days)
    train = (
        dated.withColumn("n", lookbacks).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .withColumn("day", F.date_add("on", F.col("ahead"))).withColumn("lookback_hours", F.col("n") * 24).filter(in_span)
    )
    test = dated.withColumn("n", lookbacks).withColumn("lookback_hours", F.col("n") * 24).withColumn("day", F.col("on")).filter(in_span)
    tested = fit_and_test(spark, train, test, fold, "day", out_root)
    return tested.select(*fold, "n_train", "n_test", "accuracy", "baseline_accuracy")


def fit_and_test(spark: SparkSession, train: DataFrame, test: DataFrame, fold: list[str], apart: str, out_root: str) -> DataFrame:
    """Fit a model on each fold's training rows, save its weights, and measure the saved model on the fold's test rows.

    Folds that differ in the key ``apart`` have no influence on each other. Folds without training or test rows go to ``skipped``.
    """
    per_label = train.groupBy(*fold, "label").agg(F.count("*").alias("n"))
    trained = per_label.groupBy(*fold).agg(F.sum("n").alias("n_train"), (-F.max(F.struct("n", (-F.col("label")).alias("least")))["least"]).alias("top"))
    tested = test.groupBy(*fold).agg(F.count("*").alias("n_test"))
    folds = trained.join(tested, fold, "full")
    folds.write.parquet(f"{out_root}/folds")
    folds = spark.read.parquet(f"{out_root}/folds")
    complete = folds.filter("n_train > 0 and n_test > 0")
    folds.join(complete, fold, "left_anti").select(*fold, "n_train", "n_test").write.parquet(f"{out_root}/skipped")

    M.fit_models(train.join(complete, fold, "left_semi"), keys=tuple(fold), apart=apart).write.parquet(f"{out_root}/models")
    matrices = M.weight_matrices(spark.read.parquet(f"{out_root}/models"), fold)
    scored = test.join(matrices, fold).withColumn("prediction", predict(F.col("W"), F.col("features")))
    hits = scored.join(complete.select(*fold, "top"), fold).groupBy(*fold).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((is_clear(F.col("prediction")) == is_clear(F.col("label"))).cast("int")).alias("clear_accuracy"),
        F.avg((F.col("label") == F.col("top")).cast("int")).alias("baseline_accuracy"),
    )
    return complete.join(hits, fold).select(*fold, "n_train", "n_test", "accuracy", "clear_accuracy", "baseline_accuracy")


def train_by_lead_time(
    spark: SparkSession, series: DataFrame, links: DataFrame, span: tuple[dt.datetime, dt.datetime], split_at: dt.datetime, leads: list[int], out_root: str
) -> DataFrame:
    """For each target and lead time, fit on what was known before ``split_at`` and predict the time after it.

    A training example's label lies before ``split_at``, a test example's anchor at or after it.
    """
    path = f"{out_root}/examples"
    Fe.examples_by_lead_time(series, links, *span, leads).write.parquet(path)
    examples = spark.read.parquet(path)
    label_ts = Fe.shift(F.col("anchor_ts"), Fe.MINUTE, F.col("lead_minutes"))
    train, test = examples.filter(label_ts < F.lit(split_at)), examples.filter(F.col("anchor_ts") >= F.lit(split_at))
    return fit_and_test(spark, train, test, ["target_id", "lead_minutes"], "lead_minutes", out_root)


def promote_best_versions(spark: SparkSession, examples: DataFrame, versions: DataFrame, weights: DataFrame, out_root: str) -> DataFrame:
    """Compare each target's usable versions on examples newer than all of them, and register the best.

    Writes ``comparison`` (every version with its accuracy, chosen or not) and ``serving`` (the
    version that each target should serve). Without newer examples the current version stays.
    """
    usable = M.usable_versions(versions, weights).select(*M.MODEL_KEY, "trained_at", "model_path")
    newest = usable.groupBy("target_id").agg(F.max("trained_at").alias("newest"))
    newer = examples.join(newest, "target_id").filter("anchor_ts > newest").select("target_id", "features", "label")
    matrices = M.weight_matrices(weights.join(usable, M.MODEL_KEY, "left_semi"), M.MODEL_KEY)
    results = M.score(newer, matrices).groupBy(*M.MODEL_KEY).agg(
        F.count("*").alias("n_eval"), F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy")
    )
    usable.join(results, M.MODEL_KEY, "left").fillna(0, ["n_eval"]).write.parquet(f"{out_root}/comparison")
    current = F.max(F.struct("trained_at", "version", "accuracy"))
    best = F.max(F.struct("accuracy", "trained_at", "version", "model_path"))
    chosen = spark.read.parquet(f"{out_root}/comparison").groupBy("target_id").agg(
        F.max("n_eval").alias("n_eval"), current.alias("current"), best.alias("best")
    )
    chosen.select("target_id", "best.version", "best.model_path").write.parquet(f"{out_root}/serving")
    return chosen.select(
        "target_id", "n_eval",
        F.col("current.version").alias("current_version"), F.col("current.accuracy").alias("current_accuracy"),
        F.col("best.version").alias("best_version"), F.col("best.accuracy").alias("best_accuracy"),
        (F.col("best.version") != F.col("current.version")).alias("switched"),
    )
