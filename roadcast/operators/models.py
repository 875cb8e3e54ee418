"""Per-target speed classifiers: split, fit, registry, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.scoring import predict
from roadcast.functions.split import SPLIT_SEED, TRAIN_SHARE, is_train
from roadcast.operators.fitting import MAX_ITER, N_CLASSES, N_FEATURES, fit_together

MODEL_KEY = ["target_id", "version"]


def split_examples(examples: DataFrame, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> DataFrame:
    """Add is_train from a hash of (seed, target, anchor): repeatable under any partitioning."""
    return examples.withColumn("is_train", is_train(F.col("target_id"), F.col("anchor_ts"), seed, share))


def trainable_targets(split: DataFrame) -> DataFrame:
    counts = split.groupBy("target_id").agg(
        F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
    )
    return counts.withColumn("trainable", (F.col("n_train") > 0) & (F.col("n_test") > 0))


def fit_models(
    train_rows: DataFrame, max_iter: int = MAX_ITER, keys: tuple[str, ...] = ("target_id",), apart: str | None = None
) -> DataFrame:
    """One multinomial model per target, or per ``keys``: rows (*keys, speed_class, weights) for every class."""
    return fit_together(train_rows, list(keys), max_iter, apart)


def _good_weights(col: str = "weights", n_features: int = N_FEATURES):
    return (F.size(col) == n_features) & ~F.exists(col, lambda x: x.isNull())


def weight_integrity(versions: DataFrame, weights: DataFrame, n_classes: int = N_CLASSES, n_features: int = N_FEATURES) -> DataFrame:
    """Completeness of each published version's weights (and of weights without a version)."""
    stats = (
        weights.groupBy("target_id", "version", "speed_class", "weights")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*MODEL_KEY)
        .agg(
            F.count_distinct(F.when(F.col("speed_class").between(0, n_classes - 1), F.col("speed_class"))).cast("int").alias("n_classes"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~F.coalesce(_good_weights("weights", n_features), F.lit(False))).alias("bad_length"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        )
    )
    listed = versions.filter(F.col("model_path").isNotNull()).select(*MODEL_KEY).distinct().withColumn("_listed", F.lit(True))
    all_versions = versions.select(*MODEL_KEY).distinct().withColumn("_known", F.lit(True))
    unlisted = stats.join(all_versions, MODEL_KEY, "left").filter(F.col("_known").isNull()).select(*MODEL_KEY)
    keys = listed.select(*MODEL_KEY).unionByName(unlisted)
    out = keys.join(stats, MODEL_KEY, "left").join(listed, MODEL_KEY, "left")
    return out.select(
        *MODEL_KEY,
        F.coalesce("n_classes", F.lit(0)).cast("int").alias("n_classes"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("bad_length", F.lit(0)).cast("bigint").alias("bad_length"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (
            F.coalesce(F.col("_listed"), F.lit(False))
            & (F.coalesce("n_classes", F.lit(0)) == n_classes)
            & (F.coalesce("n_rows", F.lit(0)) == n_classes)
            & (F.coalesce("bad_length", F.lit(0)) == 0)
        ).alias("usable"),
    )


def usable_versions(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Published versions that scored above zero and have complete weights."""
    complete = weight_integrity(versions, weights).filter("usable").select(*MODEL_KEY)
    return versions.filter(F.col("model_path").isNotNull() & (F.col("accuracy") > 0)).join(complete, MODEL_KEY, "left_semi")


def current_models(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per target, the usable published version with the greatest trained_at."""
    latest = usable_versions(versions, weights).groupBy("target_id").agg(
        F.max(F.struct("trained_at", "version", "accuracy", "model_path")).alias("m")
    )
    return latest.select(
        "target_id",
        F.col("m.version").alias("version"),
        F.col("m.trained_at").alias("trained_at"),
        F.col("m.accuracy").alias("accuracy"),
        F.col("m.model_path").alias("model_path"),
    )


def weight_matrices(weights: DataFrame, keys: list[str], n_classes: int = N_CLASSES) -> DataFrame:
    """Per model key, the class-ordered weight matrix ``W`` (array of n_classes arrays)."""
    by_class = weights.select(*keys, "speed_class", "weights").dropDuplicates().groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("speed_class", "weights"))).alias("_m")
    )
    return by_class.select(
        *keys, F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda c: F.element_at(F.col("_m"), c)).alias("W")
    )


def serving_models(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Current model of each target with its weight matrix: target_id, version, W."""
    current = current_models(versions, weights).select(*MODEL_KEY)
    usable_weights = weights.join(current, MODEL_KEY, "left_semi")
    return weight_matrices(usable_weights, MODEL_KEY)


def score(rows: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Add version and prediction to rows with target_id and features, from per-target models."""
    scored = rows.join(models, "target_id", how)
    return scored.withColumn("prediction", predict(F.col("W"), F.col("features"))).drop("W")


def accuracy_by_target(scored: DataFrame) -> DataFrame:
    """Held-out rows scored by a model: n_test, n_correct and their ratio per target."""
    return (
        scored.filter(~F.col("is_train"))
        .groupBy("target_id", "version")
        .agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )


def accept_models(versions: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    """Replay training runs in time order; a run above ``min_accuracy`` becomes current."""
    runs = versions.select("target_id", "version", "accuracy", "trained_at").withColumn(
        "accepted", F.col("accuracy") > F.lit(min_accuracy)
    )
    earlier = (
        Window.partitionBy("target_id").orderBy(F.unix_micros("trained_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    prev = F.max(F.when(F.col("accepted"), F.struct(F.col("trained_at"), F.col("version")))).over(earlier)
    return runs.withColumn("previous_current", prev.getField("version")).select(
        "target_id",
        "version",
        "accuracy",
        "accepted",
        "previous_current",
        F.when(F.col("accepted"), F.col("version")).otherwise(F.col("previous_current")).alias("current_after"),
    )
