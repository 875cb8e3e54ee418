"""Encoding whole texts with a byte-level BPE vocabulary, and decoding them again.

Frequent words are looked up in a minimal acyclic transducer that is compiled
from the words of all documents and memory-mapped by every worker; other words
are merged exactly. The ids are those of the tokenizers library for the same file.
"""

from __future__ import annotations

import gc
import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.lexicon import Lexicon, compile_lexicon
from roadcast.llm.storage import stored

#: The characters of Unicode's White_Space property, for use inside a character class.
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the vocabulary.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: A coarser split whose pieces the pattern above never joins: it is cheap, and its pieces repeat.
CHUNKS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Remembered chunks of a worker and words counted before a task hands them on.
MEMORY = 400_000


def is_one_word(chunk: str) -> bool:
    """Whether a chunk is surely one word of the split pattern: letters A-Z only, perhaps after a space."""
    return chunk.isascii() and (chunk[1:] if chunk[0] == " " else chunk).isalpha()


def byte_of_char() -> dict[str, int]:
    """The vocabulary's printable stand-ins for bytes: printable Latin-1 characters stand for themselves, others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """Chunk -> its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary_file: str, lexicon: Lexicon | None = None):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        stand_in = byte_of_char()
        ids = spec["model"]["vocab"]
        self.tokens = {i: bytes(map(stand_in.__getitem__, token)) for token, i in ids.items()}
        # Merging by rank needs the ids to follow the order of the merge rules; then the pair with the lowest id goes first.
        self.merged = tiktoken.Encoding(
            "words", pat_str=r"(?s:.+)", mergeable_ranks={token: i for i, token in self.tokens.items()}, special_tokens={}
        )._core_bpe.encode_single_piece
        self.id_bytes = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.words: dict[str, bytes] = {}
        #: Strings that are one token wherever they stand in a text.
        self.whole = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.whole.items()}
        self.split_whole = regex.compile("(" + "|".join(map(regex.escape, sorted(self.whole, key=len, reverse=True))) + ")").split if self.whole else None
        self.spelled = pa.array([self.tokens.get(i) for i in range(max(self.tokens, default=-1) + 1)], pa.large_binary())
        self.lexicon = lexicon

    def merge_word(self, word: bytes) -> bytes:
        return b"".join(map(self.id_bytes.__getitem__, self.merged(word)))

    def encode_word(self, word: str) -> bytes:
        written = word.encode()
        found = self.lexicon.get(written) if self.lexicon else None
        self.words[word] = found = self.merge_word(written) if found is None else found
        return found

    def __missing__(self, chunk: str) -> bytes:
        words = self.words
        if is_one_word(chunk):
            out = words.get(chunk) or self.encode_word(chunk)
        else:
            out = b"".join([words.get(word) or self.encode_word(word) for word in WORDS.findall(chunk)])
        if len(chunk) <= 40:
            self[chunk] = out
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, without added begin or end tokens."""
        if len(self) > MEMORY:
            self.clear()
            self.words.clear()
        if self.split_whole is None or not any(map(text.__contains__, self.whole)):
            return b"".join(map(self.__getitem__, CHUNKS.findall(text)))
        return b"".join(
            self.whole[part].to_bytes(4, "little") if part in self.whole else b"".join(map(self.__getitem__, CHUNKS.findall(part)))
            for part in self.split_whole(text)
        )

    def decode(self, texts: list[bytes]) -> list[str]:
        """The texts of token ids; bytes that are no UTF-8 become U+FFFD. The tokens of all texts are looked up at once."""
        ends = np.cumsum([0, *(len(ids) // 4 for ids in texts)])
        found = self.spelled.take(pa.array(np.frombuffer(b"".join(texts), np.uint32)))
        _, offsets, data = found.buffers()
        if data is None:
            return [""] * len(texts)
        at = np.frombuffer(offsets, np.int64)[ends].tolist()
        data = memoryview(data)
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])]


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """At most ``size`` words (of the vocabulary's split pattern), the most frequent of all documents; of equally frequent ones all or none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words(counts: Counter) -> pa.RecordBatch:
            found: Counter = Counter()
            for chunk, n in counts.items():
                for word in (chunk,) if is_one_word(chunk) else WORDS.findall(chunk):
                    found[word] += n
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(CHUNKS.findall(text.as_py()))
                if len(counts) > MEMORY:
                    yield words(counts)
                    counts.clear()
        yield words(counts)

    counted = docs.where(F.length(text_col) > 0).select(text_col).mapInArrow(count, "word string, n bigint")
    totals = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # How many words have each count tells where to stop, so that only the words wanted reach the driver.
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = totals.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", so_far).where(F.col("so_far") <= size).agg(F.min("n")).first()[0]
    return [] if least is None else [row.word for row in totals.where(F.col("n") >= least).select("word").collect()]


@lru_cache(maxsize=1)  # with its remembered chunks, each takes about a hundred megabytes of a worker
def encoder(vocabulary_file: str, lexicon_name: str | None = None) -> ByteBpe:
    return ByteBpe(vocabulary_file, Lexicon(SparkFiles.get(lexicon_name)) if lexicon_name else None)


def share_lexicon(docs: DataFrame, vocabulary_file: str, text_col: str, size: int) -> str:
    """Compile the most frequent words, hand the file to all executors, and return its name there."""
    bpe = encoder(vocabulary_file)
    words = [word.encode() for word in frequent_words(docs, text_col, size)]
    name = f"lexicon-{uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    with open(path, "wb") as file:
        file.write(compile_lexicon({word: bpe.merge_word(word) for word in words}))
    docs.sparkSession.sparkContext.addFile(path)  # Spark copies it from the driver to each executor
    return name


def encode_documents(
    docs: DataFrame, vocabulary_file: str, lexicon_size: int = 50_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``ids`` (little-endian unsigned 32-bit integers) and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to an empty text. Repeated rows
    are encoded each for itself; other columns are ignored. ``lexicon_size``
    only bounds the compiled lexicon; it does not change any result.
    """
    lexicon_name = share_lexicon(docs, vocabulary_file, text_col, lexicon_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary_file, lexicon_name)
        gc.disable()  # the rules and remembered chunks stay; scanning them for garbage again and again takes long
        try:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(ids, pa.binary()), pa.array(bpe.decode(ids), pa.string())], ["id", "ids", "decoded"]
                    )
        finally:
            gc.enable()  # the worker goes on with other tasks

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count, and SHA-256 of the ids and of the decoded text, for each encoded document."""
    return encoded.select(
        id_col,
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
