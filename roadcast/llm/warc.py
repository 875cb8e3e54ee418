"""Writing web archives (WARC), and reading them back in parallel without trusting their magic.

A record starts with ``WARC/1.0``, but so may a line of its payload. Readers
therefore take every such place as a candidate only. Each tells, by its own
content length, where its successor would start. From the start of each file,
pointer jumping follows these links in doubling steps; candidates that are never
reached are payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import stored
from roadcast.session import fresh_path, work_dir

MAGIC = "WARC/1.0\r\n"
SEGMENT = """file string, split bigint, run bigint, at bigint, size bigint, length bigint, whole boolean,
    type string, record_id string, uri string, refers_to string, payload_digest string, payload_bytes bigint"""
FIELDS = ["type", "record_id", "uri", "refers_to", "payload_digest", "payload_bytes"]


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base32, as archives write it."""
    letters = F.split(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), "")
    groups = [F.conv(F.substring(digest, at, 5), 16, 10).cast("int") for at in range(1, 41, 5)]  # five hexadecimal digits make four letters
    return F.concat(*(F.get(letters, F.shiftright(group, shift).bitwiseAND(31)) for group in groups for shift in (15, 10, 5, 0)))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 0
) -> None:
    """Write one record per row under ``path``; a null payload is an empty one.

    Of the rows whose payloads are equal and have at least ``least_revisit``
    bytes, the one with the smallest id is a response with the payload, and the others
    are revisits that refer to it. Control characters and spaces in addresses are written as %20.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "bytes": F.octet_length("payload")}
    )
    keys = stored(rows.where(F.col("bytes") >= least_revisit).select("id", "digest", "bytes"), "payloads")
    firsts = keys.groupBy("digest", "bytes").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = keys.join(firsts, ["digest", "bytes"]).where("id > first").select("id", "first").distinct()
    repeats.write.parquet(at := fresh_path(spark, "revisits"))  # mostly few rows; once written, their size is known to the optimizer

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    again = F.col("first").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:record:"), column, F.lit(">"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    headers = F.concat_ws(
        "\r\n",
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("first"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    written = rows.join(spark.read.parquet(at), "id", "left").withColumn("block", block)
    record = F.concat(F.lit(MAGIC), headers, F.lit("\r\n\r\n"), "block", F.lit("\r\n"))  # the writer ends each with another line break
    written.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in data.split(b"\r\n"))
    return {key.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for key, _, value in lines}


def parse_record(data: bytes) -> dict | None:
    """A record's fields from what follows its magic; None if no record can start there.

    ``length`` is the number of bytes up to its end. Payload fields are those of the data at hand, which may be a part of the record.
    """
    head, found, block = data.partition(b"\r\n\r\n")
    headers = _headers(head) if found else {}
    size = headers.get("content-length", "")
    if not (re.fullmatch("[0-9]{1,18}", size) and headers.get("warc-type")):
        return None
    length = len(head) + 4 + int(size) + 4
    http, _, payload = block[: int(size)].partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block[: int(size)])
    row = {"type": headers["warc-type"], "record_id": headers.get("warc-record-id"), "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to")}
    if row["type"] == "revisit":
        told = _headers(http).get("content-length", "")
        return row | {"length": length, "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2], "payload_bytes": int(told) if told.isdigit() else None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"length": length, "payload_digest": digest, "payload_bytes": len(payload)}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands between two magics, as rows: a candidate record with its length, or payload.

    ``at`` counts from the split's first segment. Segments form a ``run`` as long as each one's record ends where the next segment begins.
    """
    schema = None
    here, at, run, expected = None, 0, -1, None
    for batch in batches:
        out = []
        for file, split, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, split) != here:
                here, at, expected = (file, split), 0, None
            if at != expected:
                run += 1
            record = parse_record(value) or {}
            size = len(value) + len(MAGIC)
            expected = at + record["length"] + len(MAGIC) if record else None
            out.append({"file": file, "split": split, "run": run, "at": at, "size": size, "whole": bool(record) and record["length"] == len(value)} | record)
            at += size
        schema = schema or pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}[f.split()[1]]) for f in SEGMENT.split(",")])
        yield pa.RecordBatch.from_pylist(out, schema)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` cut at every magic; large files are read by many tasks."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value"))


def _reached(segments: DataFrame) -> DataFrame:
    """The runs that the chain from each file's start enters, and where: (file, run, entry)."""
    exits = segments.groupBy("file", "run_id").agg(F.max_by(F.col("start") + F.col("length") + len(MAGIC), "start").alias("exit"))
    entries = segments.where("length is not null").select("file", F.col("start").alias("exit"), F.col("run_id").alias("to"))
    hops = stored(exits.join(entries, ["file", "exit"]).select("file", "run_id", "to", F.col("exit").alias("entry")), "chain")
    reached = stored(segments.where((F.col("start") == len(MAGIC)) & F.col("length").isNotNull()).select("file", "run_id", F.col("start").alias("entry")), "chain")
    while not hops.isEmpty():
        beyond = reached.join(hops, ["file", "run_id"]).select("file", F.col("to").alias("run_id"), hops["entry"])
        reached = stored(reached.union(beyond), "chain")
        after = hops.select("file", F.col("run_id").alias("to"), F.col("to").alias("target"), F.col("entry").alias("landing"))
        hops = stored(hops.drop("entry").join(after, ["file", "to"]).select("file", "run_id", F.col("target").alias("to"), F.col("landing").alias("entry")), "chain")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``: file, start (byte offset), type, record_id, uri, refers_to, payload_digest, payload_bytes.

    The digest is the bare base32 SHA-1 of the payload as read; revisits, which
    have none, give the digest and size that they were written with. An empty folder gives no rows.
    """
    work_dir(spark)
    segments = stored(_segments(spark, path).mapInArrow(_scan, SEGMENT), "segments")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = segments.groupBy("file", "split").agg(F.sum("size").alias("bytes")).withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    placed = segments.join(bases.drop("bytes"), ["file", "split"]).withColumns({"start": F.col("base") + F.col("at"), "run_id": F.concat_ws("-", "split", "run")})
    placed = stored(placed, "placed-segments")

    records = placed.join(_reached(placed), ["file", "run_id"]).where("length is not null and start >= entry")
    complete = records.where("whole").select("file", "start", *FIELDS)
    partial = records.where("not whole").select("file", F.col("start").alias("owner"), (F.col("start") + F.col("length")).alias("end"))
    partial = stored(partial, "split-records")
    if partial.isEmpty():
        return complete.withColumn("start", F.col("start") - len(MAGIC))
    return complete.union(_assemble(spark, path, placed, partial)).withColumn("start", F.col("start") - len(MAGIC))


def _assemble(spark: SparkSession, path: str, placed: DataFrame, partial: DataFrame) -> DataFrame:
    """Records whose payload holds magic: their segments are read again and joined."""
    in_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = placed.join(partial.withColumn("start", F.col("owner")), ["file", "start"], "left")
    owned = owned.withColumn("last", F.max(F.when(F.col("owner").isNotNull(), F.struct("owner", "end"))).over(in_file))
    parts = owned.where("start < last.end").select("file", "split", "at", "start", F.col("last.owner").alias("owner"))
    parts.write.parquet(at := fresh_path(spark, "record-parts"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, place = None, 0
        for batch in batches:
            places = []
            for file, split, value in zip(*(column.to_pylist() for column in batch.columns)):
                here, place = (file, split), place if (file, split) == here else 0
                places.append(place)
                place += len(value) + len(MAGIC)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], ["file", "split", "value", "at"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                record = parse_record(MAGIC.encode().join(part["value"] for part in sorted(row["parts"], key=lambda part: part["start"])))
                rows.append({"file": row["file"], "start": row["owner"]} | {field: record[field] for field in FIELDS})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("start", pa.int64()), *((f, pa.int64() if f == "payload_bytes" else pa.string()) for f in FIELDS)]))

    values = _segments(spark, path).mapInArrow(number, "file string, split bigint, value binary, at bigint")
    grouped = values.join(spark.read.parquet(at), ["file", "split", "at"]).groupBy("file", "owner").agg(F.collect_list(F.struct("start", "value")).alias("parts"))
    text = ", ".join(f"{field} {'bigint' if field == 'payload_bytes' else 'string'}" for field in FIELDS)
    return grouped.mapInArrow(join, f"file string, start bigint, {text}")
