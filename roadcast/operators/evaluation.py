"""Model diagnostics: label balance, missing features, baselines, confusion, backtests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.speed import CLEAR_FROM


def label_class_distribution(examples: DataFrame) -> DataFrame:
    counts = examples.groupBy("target_id", "label").agg(F.count(F.lit(1)).alias("n_examples"))
    total = F.sum("n_examples").over(Window.partitionBy("target_id"))
    return counts.withColumn("share", F.col("n_examples") / total)


def feature_missing_rate(examples: DataFrame, n_slots: int = 15, positions: int = 5, fill: float = -1.0) -> DataFrame:
    per_slot = examples.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.array(*[F.count_if(F.col("features")[s] == F.lit(fill)) for s in range(n_slots)]).alias("missing"),
    )
    exploded = per_slot.select("target_id", "n_examples", F.posexplode("missing").alias("slot", "n_missing"))
    return exploded.select(
        "target_id",
        F.col("slot").cast("int").alias("slot"),
        (F.col("slot") % positions).cast("int").alias("position"),
        (F.col("slot") / positions).cast("int").alias("moment"),
        "n_examples",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.col("n_missing") / F.col("n_examples")).alias("missing_share"),
    )


def majority_class_baseline(split: DataFrame) -> DataFrame:
    train = split.filter("is_train").groupBy("target_id", "label").agg(F.count(F.lit(1)).alias("n"))
    majority = train.groupBy("target_id").agg(F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg_label"))).alias("m")).select(
        "target_id", (-F.col("m.neg_label")).cast("int").alias("majority_class")
    )
    test = split.filter(~F.col("is_train")).join(majority, "target_id")
    return test.groupBy("target_id", "majority_class").agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.count_if(F.col("label") == F.col("majority_class")) / F.count(F.lit(1))).alias("baseline_accuracy"),
    ).select("target_id", "majority_class", "n_test", "baseline_accuracy")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    return scored.filter(~F.col("is_train")).groupBy("target_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_precision_recall(scored: DataFrame, n_classes: int = 11) -> DataFrame:
    held = scored.filter(~F.col("is_train"))
    both = held.select(
        "target_id",
        F.explode(F.array_distinct(F.array("label", "prediction"))).alias("speed_class"),
        "label",
        "prediction",
    )
    stats = both.groupBy("target_id", "speed_class").agg(
        F.count_if(F.col("label") == F.col("speed_class")).alias("n_label"),
        F.count_if(F.col("prediction") == F.col("speed_class")).alias("n_predicted"),
        F.count_if((F.col("label") == F.col("speed_class")) & (F.col("prediction") == F.col("speed_class"))).alias("n_hit"),
    )
    return stats.select(
        "target_id",
        F.col("speed_class").cast("int").alias("speed_class"),
        "n_label",
        "n_predicted",
        "n_hit",
        F.when(F.col("n_predicted") > 0, F.col("n_hit") / F.col("n_predicted")).alias("precision"),
        F.when(F.col("n_label") > 0, F.col("n_hit") / F.col("n_label")).alias("recall"),
    )


def model_drift_check(current: DataFrame, holdout: DataFrame) -> DataFrame:
    joined = current.select("target_id", "version", F.col("accuracy").alias("recorded_accuracy")).join(
        holdout.select("target_id", F.col("accuracy").alias("current_accuracy"), "n_test"), "target_id"
    )
    return joined.select(
        "target_id",
        "version",
        "recorded_accuracy",
        "current_accuracy",
        "n_test",
        (F.col("current_accuracy") - F.col("recorded_accuracy")).alias("change"),
    )


def forecast_backtest(stored: DataFrame, series: DataFrame) -> DataFrame:
    observed = series.select(
        F.col("monitor_id").alias("target_id"), F.col("bucket_ts").alias("_minute"), F.col("speed_class").alias("observed")
    )
    keyed = stored.select("as_of", "target_id", F.col("speed_class").alias("predicted")).withColumn(
        "_minute", F.date_trunc("minute", "as_of")
    )
    joined = keyed.join(observed, ["target_id", "_minute"], "left")
    return joined.select(
        "as_of",
        "target_id",
        "predicted",
        "observed",
        (F.col("predicted") == F.col("observed")).alias("hit"),
        ((F.col("predicted") >= CLEAR_FROM) == (F.col("observed") >= CLEAR_FROM)).alias("clear_hit"),
    )


def merge_forecasts(old: DataFrame, run: DataFrame) -> DataFrame:
    """Run rows (non-null class) replace stored rows of the same request time and target."""
    fresh = (
        run.filter(F.col("speed_class").isNotNull())
        .select(F.col("as_ts").alias("as_of"), "target_id", "speed_class", "is_clear")
        .dropDuplicates(["as_of", "target_id"])
        .withColumn("origin", F.lit("run"))
    )
    kept = old.select("as_of", "target_id", "speed_class", "is_clear").join(
        fresh.select("as_of", "target_id"), ["as_of", "target_id"], "left_anti"
    ).withColumn("origin", F.lit("store"))
    return fresh.unionByName(kept)


def poisson_draw(*keys: Column) -> Column:
    """A number from the Poisson distribution with mean 1 that depends on ``keys`` alone."""
    uniform = F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / float(1 << 53)
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(16)]
    return sum(((uniform >= F.lit(share)).cast("int") for share in below), F.lit(0))


def model_skill(scored: DataFrame, series: DataFrame, resamples: int = 2000, seed: int = 11) -> DataFrame:
    """How much better each target's model is than expecting its road to stay as last seen.

    ``scored`` has target_id, version, anchor_ts, label and prediction. Rows of targets never seen before the
    anchor are not judged. The bounds of the gain hold 95 % of its values when whole hours are drawn again, so
    that the likeness of neighbouring minutes does not make the result look more certain than it is.
    """
    own = series.join(scored.select(F.col("target_id").alias("monitor_id")).distinct(), "monitor_id", "left_semi")
    before = F.lag("speed_class").over(Window.partitionBy("monitor_id").orderBy("bucket_ts"))
    seen = own.select(F.col("monitor_id").alias("target_id"), F.col("bucket_ts").alias("anchor_ts"), before.alias("last_seen")).filter("last_seen IS NOT NULL")
    hours = scored.join(seen, ["target_id", "anchor_ts"]).groupBy("target_id", "version", F.date_trunc("hour", "anchor_ts").alias("hour")).agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("model"), F.count_if(F.col("last_seen") == F.col("label")).alias("last")
    )
    # Sample 0 is the data themselves. All samples of a target are summed where its hours lie.
    samples = hours.repartition("target_id").withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
    times = F.when(F.col("sample") == 0, 1).otherwise(poisson_draw(F.lit(seed), F.col("hour"), F.col("sample")))
    sums = samples.withColumn("times", times).groupBy("target_id", "version", "sample").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in ("n", "model", "last")])
    gains = sums.filter("n > 0").withColumn("gain", (F.col("model") - F.col("last")) / F.col("n"))
    whole = lambda column: F.max(F.when(F.col("sample") == 0, column))
    bound = lambda share: F.percentile(F.when(F.col("sample") > 0, F.col("gain")), share)
    return gains.groupBy("target_id", "version").agg(
        whole(F.col("n")).alias("n_eval"), whole(F.col("model") / F.col("n")).alias("model_accuracy"), whole(F.col("last") / F.col("n")).alias("last_seen_accuracy"),
        whole(F.col("gain")).alias("gain"), bound(0.025).alias("gain_low"), bound(0.975).alias("gain_high"),
    )
