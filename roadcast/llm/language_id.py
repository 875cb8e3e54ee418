"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, counted on a
bounded sample of its documents. A byte's code length under a language is that
of the longest context in which the language has seen the byte; every shorter
step costs the context's escape probability. After fitting, the statistics stay
frozen, and the language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = 3
#: Bytes scored at once; a long text is scored in pieces that overlap by a context.
PIECE = 1 << 18
#: Contexts of three bytes whose code lengths are computed together.
TOGETHER = 1024


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 for bytes not seen in the sample
    contexts: np.ndarray  # three symbols -> row of the longest context that any language has seen
    bits: np.ndarray  # (row, symbol) -> code length in bits, one column per language

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        a = int(self.symbols.max()) + 1
        data = np.frombuffer(b" " * ORDER + text.encode(), np.uint8)
        total = np.zeros(len(self.languages))
        for start in range(ORDER, len(data), PIECE):
            s = self.symbols[data[start - ORDER : start + PIECE]]
            rows = self.contexts[(s[:-3] * a + s[1:-2]) * a + s[2:-1]]
            total += self.bits[rows * a + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0 for texts without any letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(bits[best] - bits, 0)).sum())


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """The text of at most ``per_language`` documents of each language, chosen by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = docs.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    picked = docs.sparkSession.createDataFrame(ids.select("id").distinct().toArrow())
    return docs.join(picked, "id", "left_semi")


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte with its three predecessors, as (lang, four bytes as one number, n)."""
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            b = np.frombuffer(b" " * ORDER + text.as_py().encode(), np.uint8).astype(np.int64)
            grams, n = np.unique(((b[:-3] * 256 + b[1:-2]) * 256 + b[2:-1]) * 256 + b[3:], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "gram": grams, "n": n})


def fit_language_model(
    docs: DataFrame, per_language: int = 400, min_context: int = 6, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on at most ``per_language`` labelled documents of each language; rows without a language or text are left out.

    Contexts of three bytes that the whole sample holds fewer than ``min_context`` times are left to shorter ones.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counted = _sample(labelled, per_language).select("lang", "text").mapInArrow(_count_contexts, "lang string, gram bigint, n bigint")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 3)
    lang = np.searchsorted(languages, table.column("lang").to_pylist())
    grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy().astype(np.float64)
    bytes_of = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(bytes_of)
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    return _build(languages, symbols, symbols[bytes_of], lang.astype(np.int64), n, min_context)


def _build(languages: list[str], symbols: np.ndarray, grams: np.ndarray, lang: np.ndarray, n: np.ndarray, min_context: int) -> LanguageModel:
    a, many = int(symbols.max()) + 1, len(languages)
    p = np.full((1, a, many), 1 / a)  # below the empty context all symbols are alike
    for order in range(3):
        context = np.zeros(len(n), np.int64)
        for symbol in grams[3 - order : 3]:
            context = context * a + symbol
        counts = np.zeros((a**order, a, many))
        np.add.at(counts, (context, grams[3], lang), n)
        p = _blend(counts, np.tile(p, (a**order // len(p), 1, 1)))  # the shorter context is the longer one's end
    context = (grams[0] * a + grams[1]) * a + grams[2]
    known, at = np.unique(context, return_inverse=True)
    kept = np.bincount(at, n, len(known)) >= min_context
    row = np.cumsum(kept) - 1
    kept_contexts = known[kept]
    contexts = np.tile(np.arange(a * a, dtype=np.int32), a)
    contexts[kept_contexts] = a * a + np.arange(len(kept_contexts), dtype=np.int32)
    bits = np.empty((a * a + len(kept_contexts), a, many), np.float32)
    bits[: a * a] = -np.log2(p)
    use = np.flatnonzero(kept[at])
    use = use[np.argsort(row[at[use]], kind="stable")]
    rows = row[at[use]]
    # A few contexts at a time, as the tables on the way are several times as large as the model.
    for start in range(0, len(kept_contexts), TOGETHER):
        part = kept_contexts[start : start + TOGETHER]
        now = use[slice(*np.searchsorted(rows, [start, start + TOGETHER]))]
        counts = np.zeros((len(part), a, many))
        np.add.at(counts, (row[at[now]] - start, grams[3][now], lang[now]), n[now])
        bits[a * a + start : a * a + start + len(part)] = -np.log2(_blend(counts, p[part % (a * a)]))
    return LanguageModel(languages, symbols, contexts, bits.reshape(-1, many))


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in a context: seen symbols by their counts, others by the escape to the shorter context."""
    total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    every = np.maximum(total + distinct, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / every, distinct / every * shorter))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1) behind its own.

    Null and empty texts and texts without a letter get ``und`` and 0, as does
    every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(text_at)]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    text_at = rows.columns.index(text_col)
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)
