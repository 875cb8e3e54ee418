"""Removing long passages that an earlier document already has, found by recompression.

Recompression rewrites every text in rounds, and in each it gives pairs of
neighbouring symbols, one from each half of the alphabet, a name of their own.
Names are hashes of what they stand for and halves are a bit of the name, so all
tasks agree on them without talking to each other. A run of one symbol keeps
that symbol's name, whatever its length, since a passage may begin inside it.
Two copies of a passage thus get the same symbols except near their ends. High
symbols that several documents hold reveal the windows that may repeat; hashes
of the windows' own words verify them. Texts that are equal as a whole need none of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.llm.storage import split_by_keys, stored
from roadcast.llm.word_hashes import BASES, Words, blocks, mix, span_hashes

ROUNDS = 4
#: Words a symbol stands for at most. Each end of a passage can differ by 1, 2, 4 and 8 words in the four rounds.
LONGEST = 8
MARGIN = 15
#: Texts that are cut before their rows are passed on.
TOGETHER = 256
SHORTEST_WINDOW = 2 * MARGIN + 2 * LONGEST - 1  # so that a whole symbol always lies between the margins


def recompress(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols after all rounds: name, first word, number of words."""
    name, first, text = words.hashes, np.arange(len(words.hashes)), words.text_of
    length = np.ones(len(name), np.int64)
    for r in range(ROUNDS):
        if len(name) < 2:
            break
        half = (mix(name + np.uint64(r + 1)) >> np.uint64(17)) & np.uint64(1)
        joined = (half[:-1] < half[1:]) & (text[1:] == text[:-1]) & (length[:-1] + length[1:] <= LONGEST)
        left = np.flatnonzero(joined)
        named = mix(name[left] * np.uint64(BASES[0]) + name[left + 1])
        keep = np.ones(len(name), bool)
        keep[left + 1] = False
        name = name.copy()
        name[left] = named
        length = length.copy()
        length[left] += length[left + 1]
        name, first, text, length = name[keep], first[keep], text[keep], length[keep]
    return name, first, length


def anchors(words: Words, window: int) -> np.ndarray:
    """For the window that starts at each word, its longest symbol between the margins (ties: the largest name); 0 for none.

    Equal windows have equal anchors. Windows that reach past their text are to be left out by the caller.
    """
    name, first, length = recompress(words)
    best = np.zeros(len(words.hashes) + window, np.uint64)
    best[first] = length.astype(np.uint64) << np.uint64(60) | name >> np.uint64(4)
    best = best[MARGIN:]
    span, reach = window - 2 * MARGIN - LONGEST + 1, 1  # first words of symbols that surely end before the margin
    while reach < span:
        step = min(reach, span - reach)
        best = np.maximum(best[:-step], best[step:])
        reach += step
    return best[: len(words.hashes)]


def _anchor_runs(window: int):
    """Each stretch of windows with one anchor, as (symbol, row, first window, windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(2)):
                words = Words(texts)
                whole = np.flatnonzero(np.arange(len(words.hashes)) + window <= words.bounds[1:][words.text_of])
                symbol, text = anchors(words, window)[whole], words.text_of[whole]
                new = np.ones(len(whole), bool)
                new[1:] = (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1])
                start = np.flatnonzero(new)
                rows = pa.array(text[start] + at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(symbol[start].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((whole[start] - words.bounds[text[start]]).astype(np.int32)),
                     pa.array(np.diff(start, append=len(whole)).astype(np.int32))],
                    ["symbol", "id", "version", "first", "n"],
                )

    return run


def _window_hashes(window: int):
    """The hash of every window in the stretches that a text came with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = batch.column(3)
            for at, texts in blocks(batch.column(2)):
                words = Words(texts)
                part = stretches.slice(at, len(texts))
                first, n = (part.flatten().field(k).to_numpy() for k in ("first", "n"))
                text = np.repeat(np.arange(len(texts)), pc.list_value_length(part).to_numpy())
                text, place = np.repeat(text, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                start = words.bounds[text] + place
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(words.hashes, start, start + window, BASES[1]).view(np.int64)),
                     batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place.astype(np.int32))],
                    ["hash", "id", "version", "start"],
                )

    return run


def cut_windows(text: str, starts: list[int] | None, window: int, is_copy: bool = False) -> tuple[str, int, int]:
    """``text`` without the words of the windows that begin at ``starts``; its number of words, and of removed ones.

    All windows of a copy go. White space behind a removed word goes with it; everything else stays as it was.
    """
    words = Words([text.encode()], hashed=False)
    n = len(words.starts)
    if is_copy and n >= window:
        return "", n, n
    if not starts:
        return text, n, 0
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, np.array(starts) + window, -1)
    gone = np.cumsum(depth[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    places = np.append(words.starts, len(words.data) - 1)
    kept, last = [], 0
    for a, b in zip(places[edges[::2]], places[edges[1::2]]):
        kept.append(words.data[last:a])
        last = b
    return b"".join([*kept, words.data[last:-1]]).decode(), n, int(gone.sum())


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of ``window`` or more words that a document with a smaller id has too.

    Every word of a window whose word sequence also stands in a document with a
    smaller id is removed; windows are judged on the input. Adds ``n_words`` and
    ``n_removed``. Null texts stay null and have no words; texts shorter than a
    window stay as they are; repeats within a document stay. Rows with one id
    count as one document and do not take words from each other; rows without an
    id stay whole.
    """
    if window < SHORTEST_WINDOW:
        raise ValueError(f"windows need at least {SHORTEST_WINDOW} words")
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    version = F.pmod(F.xxhash64(text_col), F.lit(32749)).cast("int")  # tells rows with one id apart
    texts = docs.select(F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    with_id = texts.where(F.col("id").isNotNull() & (F.length("text") >= 2 * window - 1))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, version int"

    def shared(rows: DataFrame, key: str) -> DataFrame:
        """Keys that several documents hold, with the smallest id."""
        return rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")

    whole = with_id.select("id", "version", F.md5("text").alias("whole"))
    copies = whole.join(shared(whole, "whole"), "whole").where("first_id < id").select("id", "version").distinct()
    copies = stored(copies, "copies")
    unlike = with_id.join(copies, ["id", "version"], "left_anti")

    runs = unlike.mapInArrow(_anchor_runs(window), f"symbol bigint, {kind}, first int, n int")
    stretches = (
        runs.join(shared(runs, "symbol").select("symbol"), "symbol")
        .groupBy("id", "version").agg(F.collect_set(F.struct("first", "n")).alias("stretches"))
    )
    stretches = stored(stretches, "stretches")
    held, _ = split_by_keys(unlike, stretches.select("id"), "id")
    windows = held.join(stretches, ["id", "version"]).mapInArrow(_window_hashes(window), f"hash bigint, {kind}, start int")
    repeats = (
        windows.join(shared(windows, "hash"), "hash").where("first_id < id")
        .groupBy("id", "version").agg(F.collect_set("start").alias("starts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, len(whole), TOGETHER)):
            done = [
                (None, 0, 0) if text is None else cut_windows(text, starts, window, is_copy)
                for text, starts, is_copy in zip(*(batch.column(i).to_pylist() for i in (text_at, len(names), len(names) + 1)))
            ]
            columns = list(batch.columns[: len(names)])
            columns[text_at] = pa.array([d[0] for d in done], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64())], [*names, "n_words", "n_removed"]
            )

    text_at = names.index(text_col)
    keyed = docs.withColumns({"_id": F.col(id_col), "_version": version})
    found = repeats.withColumn("copy", F.lit(False)).union(copies.select("id", "version", F.lit(None), F.lit(True)))
    found = stored(found.toDF("_id", "_version", "_starts", "_copy"), "repeats")
    touched, others = split_by_keys(keyed, found.select("_id"), "_id")
    joined = touched.join(found, ["_id", "_version"], "left").select(*names, "_starts", F.coalesce("_copy", F.lit(False)))
    joined = joined.union(others.select(*names, F.lit(None), F.lit(False)))
    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in ("n_words", "n_removed"))]))
