"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import fresh_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and read them back: work done once, no lineage to lose, and a size that the optimizer knows."""
    rows.write.parquet(path := fresh_path(rows.sparkSession, name))
    return rows.sparkSession.read.parquet(path)


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``column`` may be in ``keys`` (a table with that column), and others that surely are not.

    With this an exact join of the first part moves few wide rows for nothing. The keys are marked in two million bits,
    a quarter of a megabyte however many there are, so this table can go to every task.
    """
    place = F.pmod(F.xxhash64(column), F.lit(2**21))
    bits = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left")
    return marked.where(maybe).select(*rows.columns), marked.where(~maybe).select(*rows.columns)
