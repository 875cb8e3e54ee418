"""Telling new broker records from redelivered ones, at the same cost for every batch.

A record is known by its partition and offset. The stream's state has one bit for each offset, in
blocks of consecutive offsets, so a record counts once however late it or a copy of it arrives, a batch only
touches the blocks that its own offsets lie in, and a busy partition is spread over tasks. The state belongs to
the batch: after a stop, the replayed batch finds the same records new.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# The processor travels to the Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets of a block: 8 KB of state.
BLOCK = 1 << 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keyed state needs the RocksDB store, which holds more than an executor's memory does."""
    spark.conf.set(STATE_STORE, ROCKSDB)


class NewRecords(StatefulProcessor):
    """Passes on a block's rows whose offsets have not been seen before, as ``summary`` returns them."""

    def __init__(self, summary: Callable[[pd.DataFrame], pd.DataFrame] | None = None):
        self.summary = summary

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.seen.get()
        seen = np.unpackbits(np.frombuffer(state[0], np.uint8)) if state is not None else np.zeros(BLOCK, np.uint8)
        fresh = []
        for batch in rows:
            batch = batch.drop_duplicates("kafka_offset")
            place = batch["kafka_offset"].to_numpy() % BLOCK
            new = seen[place] == 0
            seen[place] = 1
            fresh.append(batch[new])
        self.seen.update((np.packbits(seen).tobytes(),))
        found = pd.concat(fresh).drop(columns="offset_block")
        if len(found):
            yield self.summary(found) if self.summary else found


def new_records(stream: DataFrame, summary: Callable[[pd.DataFrame], pd.DataFrame] | None = None, schema: str | None = None) -> DataFrame:
    """The stream's records, each once. With ``summary``, what it returns (columns ``schema``) for the new records of a block."""
    keep_state_on_disk(stream.sparkSession)
    blocks = stream.withColumn("offset_block", F.floor(F.col("kafka_offset") / BLOCK))
    return blocks.groupBy("kafka_partition", "offset_block").transformWithStateInPandas(
        NewRecords(summary), schema or stream.schema, outputMode="Append", timeMode="None"
    )
