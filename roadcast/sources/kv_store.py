"""Delivery of key-value triples (key, field, value) to a store or to files.

A store client is opened once per task, never per row: ``client_factory()``
must return an object with ``hset(key, field, value)`` (or a ``pipeline()``
offering it and ``execute()``) and ``close()``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def kv_export_files(triples: DataFrame, path: str) -> None:
    """Write the triples as a Parquet folder (the offline delivery)."""
    triples.write.parquet(path)


def deliver_to_store(triples: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Send every triple with one client per task, flushing every ``batch_size`` writes."""

    def send(rows) -> None:
        client = client_factory()
        try:
            pipe = client.pipeline() if hasattr(client, "pipeline") else client
            pending = 0
            for row in rows:
                pipe.hset(row["key"], row["field"], row["value"])
                pending += 1
                if pending >= batch_size and pipe is not client:
                    pipe.execute()
                    pending = 0
            if pending and pipe is not client:
                pipe.execute()
        finally:
            client.close()

    triples.select("key", "field", "value").foreachPartition(send)
