"""Live forecasting: a forecast for every target and minute, kept right as records arrive.

New records become sums per monitor and minute, which travel to the hours of forecasts that they feed. The
stream's state holds the recent minutes of each target and hour, so a late reading revises exactly the
forecasts it feeds, at any time, and a batch costs what its own readings cost. Revised forecasts
are appended with their batch; the newest wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from roadcast.functions.speed import average_speed, is_clear
from roadcast.operators import models as M
from roadcast.operators import records as R
from roadcast.operators.features import FILL, LAGS, POSITIONS, links_of
from roadcast.sources.batches import read_batches, write_batch
from roadcast.streaming.deliveries import new_records
from roadcast.streaming.triggers import start

# The processors travel to the Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = "monitor_id string, bucket_ts timestamp, speed_sum bigint, vehicle_count bigint"
FORECASTS = "target_id string, forecast_ts timestamp, version string, speed_class int, is_clear boolean"
#: Minutes that feed the forecasts of one hour: those before its first forecast up to the one before its last.
MINUTES = 60 + LAGS - 1


def minute_sums(readings: pd.DataFrame) -> pd.DataFrame:
    """Speed sum and vehicle count of each monitor and minute."""
    sums = readings.groupby(["monitor_id", "bucket_ts"], sort=False)["speed"].agg(["sum", "count"]).reset_index()
    return sums.set_axis(["monitor_id", "bucket_ts", "speed_sum", "vehicle_count"], axis=1)


class ForecastInputs(StatefulProcessor):
    """For a target and hour, adds new sums to its minutes and returns the inputs of all forecasts that they feed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.minutes = handle.getValueState("minutes", "totals binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.minutes.get()
        # Sum and count of each minute and neighbour.
        totals = np.frombuffer(state[0], np.int64).copy() if state is not None else np.zeros(MINUTES * POSITIONS * 2, np.int64)
        totals = totals.reshape(MINUTES, POSITIONS, 2)
        fed = np.zeros(60 + 2 * LAGS, bool)
        for batch in rows:
            minute = batch["minute"].to_numpy()
            np.add.at(totals, (minute, batch["position"].to_numpy()), batch[["speed_sum", "vehicle_count"]].to_numpy())
            for lag in range(LAGS):
                fed[minute - lag + LAGS] = True
        self.minutes.update((totals.tobytes(),))
        at = np.flatnonzero(fed[LAGS : LAGS + 60])
        slots = [totals[i : i + LAGS].reshape(-1, 2) for i in at]
        yield pd.DataFrame({
            "target_id": key[0], "forecast_ts": pd.to_datetime(key[1]) + pd.to_timedelta(at, unit="min"),
            "sums": [slot[:, 0].tolist() for slot in slots], "counts": [slot[:, 1].tolist() for slot in slots],
        })


def forecast_inputs(stream: DataFrame, links: DataFrame) -> DataFrame:
    """Sums and counts by feature slot of every forecast that new records of the stream feed."""
    readings = R.readings_only(R.classify_records(stream, dedupe=False))
    readings = readings.select(*R.RECORD_KEY, "monitor_id", F.date_trunc("minute", "ts").alias("bucket_ts"), "speed")
    sums = new_records(readings, minute_sums, TOTALS)
    topology = links_of(links).filter(F.col("position").between(0, POSITIONS - 1))
    hour = lambda minutes: F.date_trunc("hour", F.timestamp_add("MINUTE", F.lit(minutes), "bucket_ts"))
    fed = sums.join(topology, sums["monitor_id"] == topology["neighbor_id"]).select(
        "target_id", "position", "bucket_ts", "speed_sum", "vehicle_count", F.explode(F.array_distinct(F.array(hour(1), hour(LAGS)))).alias("hour")
    )
    minute = ((F.unix_seconds("bucket_ts") - F.unix_seconds("hour")) / 60 + LAGS).cast("int")
    return fed.withColumn("minute", minute).groupBy("target_id", "hour").transformWithStateInPandas(
        ForecastInputs(), "target_id string, forecast_ts timestamp, sums array<bigint>, counts array<bigint>", outputMode="Append", timeMode="None"
    )


def run_live_forecasts(
    stream: DataFrame, links: DataFrame, versions: DataFrame, weights: DataFrame, out_root: str, checkpoint: str,
    available_now: bool = False, trigger_interval: str = "5 seconds",
) -> StreamingQuery:
    """Forecast every minute of every target that has a model, as soon as one of its inputs arrives, and revise it with later ones."""

    def per_batch(inputs: DataFrame, batch_id: int) -> None:
        speed = lambda total, n: F.when(n > 0, average_speed(total, n)).otherwise(F.lit(FILL))
        rows = inputs.select("target_id", "forecast_ts", F.zip_with("sums", "counts", speed).alias("features"))
        scored = M.score(rows, M.serving_models(versions, weights)).withColumnRenamed("prediction", "speed_class")
        forecasts = scored.select("target_id", "forecast_ts", "version", "speed_class", is_clear(F.col("speed_class")).alias("is_clear"))
        write_batch(forecasts.withColumn("day", F.to_date("forecast_ts")), out_root, batch_id, ["day"])

    return start(forecast_inputs(stream, links).writeStream.foreachBatch(per_batch), checkpoint, available_now, trigger_interval)


def read_live_forecasts(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest forecast of each target and minute."""
    rows = read_batches(spark, out_root, f"{FORECASTS}, day date")
    newest = rows.groupBy("target_id", "forecast_ts").agg(F.max(F.struct("batch", "version", "speed_class", "is_clear")).alias("r"))
    return newest.select("target_id", "forecast_ts", "r.version", "r.speed_class", "r.is_clear")
