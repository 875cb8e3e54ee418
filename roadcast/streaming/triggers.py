"""Starting a continuous job."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool, trigger_interval: str) -> StreamingQuery:
    """Run the job from its checkpoint: once over all that has arrived (``available_now``), or on and on."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
