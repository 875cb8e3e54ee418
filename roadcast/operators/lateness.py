"""What live forecasts did not know yet: data that arrived after the forecast was due."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.scoring import predict
from roadcast.operators import buckets as B
from roadcast.operators import features as Fe
from roadcast.operators import store_log as S


def series_after(readings: DataFrame, writes: DataFrame, minutes: int) -> DataFrame:
    """The combined series, each minute as it was known ``minutes`` minutes after it began."""
    known_at = lambda minute: Fe.shift(minute, Fe.MINUTE, minutes)
    read = readings.filter(F.col("kafka_ts") < known_at(F.date_trunc("minute", "ts")))
    entry = F.try_to_timestamp(F.concat(F.substring("key", 1, 8), F.col("field")), F.lit("yyyyMMddHHmm"))
    written = S.series_writes(writes).drop("_day").filter(F.col("written_at") < known_at(entry))
    return B.combine_series(B.minute_totals(read), S.import_store_series(written))


def live_features(anchors: DataFrame, links: DataFrame, readings: DataFrame, writes: DataFrame) -> DataFrame:
    """Add the ``features`` that a forecast made at the anchor minute could have: only from what had arrived before it."""
    topo = Fe.links_of(links).filter(F.col("position").between(0, Fe.POSITIONS - 1))
    fed = []
    for lag in range(1, Fe.LAGS + 1):
        known = series_after(readings, writes, lag).join(topo, F.col("monitor_id") == F.col("neighbor_id"))
        slot = F.lit((Fe.LAGS - lag) * Fe.POSITIONS) + F.col("position")
        fed.append(known.select("target_id", Fe.shift(F.col("bucket_ts"), Fe.MINUTE, lag).alias("anchor_ts"), slot.alias("slot"), F.col("avg_speed").alias("value")))
    return Fe.with_features(anchors, reduce(DataFrame.unionByName, fed))


def late_data_impact(examples: DataFrame, links: DataFrame, readings: DataFrame, writes: DataFrame, models: DataFrame) -> DataFrame:
    """Per target and day, how often late data changed an example's features and its model's prediction, and what that did to accuracy."""
    final = examples.join(models, "target_id").select("target_id", "anchor_ts", "label", F.col("features").alias("final"))
    both = live_features(final, links, readings, writes).join(models, "target_id").select(
        "target_id", F.to_date("anchor_ts").alias("day"), "label", (F.col("features") != F.col("final")).alias("changed"),
        predict(F.col("W"), F.col("features")).alias("live"), predict(F.col("W"), F.col("final")).alias("final"),
    )
    return both.groupBy("target_id", "day").agg(
        F.count("*").alias("n_examples"), F.count_if("changed").alias("n_features_changed"), F.count_if(F.col("live") != F.col("final")).alias("n_predictions_changed"),
        F.avg((F.col("live") == F.col("label")).cast("int")).alias("live_accuracy"), F.avg((F.col("final") == F.col("label")).cast("int")).alias("final_accuracy"),
    )
