"""How each source's choice of words differs from that of its language and of every other source.

A term's price in a source depends only on how often the source has it, its
count level. How far two sources differ is therefore told by their joint table:
how many terms have level i in the one and level j in the other. The joint
tables of all pairs of sources come out of one matrix product: indicator columns
for (source, level) with a row for each term, multiplied by their transpose, in
blocks of terms and in exact numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import stored

#: Bytes of a text as its terms see them: A-Z lower-cased, other letters and all of UTF-8's longer characters kept, the rest space.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Different terms that a task counts before it passes its counts on.
HELD = 50_000
#: Indicator columns of one product.
WIDTH = 1024
#: Counts that a block of terms holds, at least.
BLOCK = 1 << 16
COUNTED = "lang string, source string, term binary, n bigint, n_docs bigint"
#: A term's smoothed share of a source's words, in billionths and from 1.
PRICE = "1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({n} + 1) div ({total} + n_terms)"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, as far as this task has seen them."""

    def passed_on() -> pa.RecordBatch:
        groups = [(*group, len(counts)) for group, counts in words.items()]
        lang, source = (pa.array([group[i] for group in groups for _ in range(group[2])], pa.string()) for i in (0, 1))
        term = pa.array((term for counts in words.values() for term in counts), pa.binary())
        n = pa.array((n for counts in words.values() for n in counts.values()), pa.int64())
        n_docs = pa.array((docs[group][term] for group, counts in words.items() for term in counts), pa.int64())
        return pa.RecordBatch.from_arrays([lang, source, term, n, n_docs], ["lang", "source", "term", "n", "n_docs"])

    words, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for row in range(len(batch)):
            lang, source, text = (column[row].as_py() for column in batch.columns)
            terms = text.translate(TERM_BYTES).split()
            counts = words[lang, source]
            held -= len(counts)
            counts.update(terms)
            held += len(counts)
            docs[lang, source].update(set(terms))
            if held > HELD:
                yield passed_on()
                words.clear()
                docs.clear()
                held = 0
    yield passed_on()


def _add_products(prices: np.ndarray, sums: np.ndarray) -> None:
    """Add what these terms tell to ``sums`` (source, other source); ``prices`` has a row for each term and a column for each source."""
    n_sources = prices.shape[1]
    levels, column = np.unique(prices + (np.arange(n_sources) << 30), return_inverse=True)
    if len(levels) > max(WIDTH, n_sources) and len(prices) > 1:
        half = len(prices) // 2
        _add_products(prices[:half], sums)
        _add_products(prices[half:], sums)
        return
    indicators = np.zeros((len(prices), len(levels)), np.float32)
    indicators[np.arange(len(prices))[:, None], column.reshape(prices.shape)] = 1
    source, price = levels >> 30, levels & (2**30 - 1)
    for start in range(0, len(levels), WIDTH):
        joint = indicators[:, start : start + WIDTH].T @ indicators
        i, j = np.nonzero(joint)
        p, q = price[start + i], price[j]
        np.add.at(sums, (source[start + i], source[j]), joint[i, j].astype(np.int64) * ((p - q) ** 2 // q))


def _differences(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """A block's share of the difference between every two sources of a language."""
    sources = sources.sort_values("place")
    sums = np.zeros((len(sources), len(sources)), np.int64)
    row, _ = pd.factorize(terms["term"])
    # Rare terms have few levels, so they go together.
    rank = np.argsort(np.argsort(np.bincount(row, terms["price"]), kind="stable"))[row] if len(terms) else row
    order = np.argsort(rank, kind="stable")
    rank, place, price = rank[order], terms["place"].to_numpy()[order], terms["price"].to_numpy()[order]
    n_terms = int(rank[-1]) + 1 if len(rank) else 0
    for start in range(0, n_terms, WIDTH):
        a, b = np.searchsorted(rank, [start, start + WIDTH])
        prices = np.tile(sources["absent"].to_numpy(np.int64), (min(WIDTH, n_terms - start), 1))
        prices[rank[a:b] - start, place[a:b]] = price[a:b]
        _add_products(prices, sums)
    one, other = np.divmod(np.arange(sums.size), max(len(sources), 1))
    lang = sources["lang"].iloc[0] if len(sources) else None
    return pd.DataFrame({"lang": lang, "one": one, "other": other, "value": sums.ravel()})[one != other]


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top_terms: int = 200
) -> DataFrame:
    """For each source of a language: how far every other source is from it, and the terms that set it apart.

    A language keeps the terms that ``min_docs`` of its documents have. With ``p`` the price of a term in
    the source and ``q`` the price that it is compared with, the term tells ``floor((p - q)^2 / q)``. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``, highest values first, ties in byte order of ``item``:

    - part ``pair``: ``item`` is another source, ``value`` the sum over all kept terms against its prices;
    - part ``term``: ``item`` is one of the ``top_terms`` terms that the source has more often than its language.

    Null texts, languages and sources count as ''. A source without terms is compared like any other, with each
    term absent; in a language without kept terms all sources are equal (0). Repeated rows count each time, an
    empty table gives no rows, and other columns are ignored.
    """
    part = lambda column: F.coalesce(column, F.lit(""))
    docs = docs.select(part(lang_col).alias("lang"), part(source_col).alias("source"), part(text_col).cast("binary").alias("text"))
    counted = docs.mapInArrow(_count, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_term = counted.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = stored(by_term.where(F.col("n_docs") >= min_docs).drop("n_docs"), "kept-terms")

    entries = kept.select("lang", "term", "n_lang", F.inline("sources"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_entries"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total", "n_entries"])
    groups = stored(groups.withColumn("place", place), "sources")
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    # The result has a row for every two sources of a language, and a block of terms at least as many counts.
    sizes = groups.groupBy("lang").agg((F.floor(F.sum("n_entries") / F.greatest(F.lit(BLOCK), F.count("*") * F.count("*"))) + 1).alias("n_blocks"))
    costed = groups.join(langs, "lang").join(sizes, "lang").withColumn("absent", F.expr(PRICE.format(n=0, total="total")))
    priced = entries.join(costed, ["lang", "source"]).withColumns(
        {"price": F.expr(PRICE.format(n="n", total="total")), "lang_price": F.expr(PRICE.format(n="n_lang", total="lang_total"))}
    )

    blocks = priced.select("lang", F.expr("pmod(xxhash64(term), n_blocks)").alias("block"), "term", "place", "price")
    beside = costed.select("lang", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "place", "absent")
    beside = beside.toDF("lang", "block", "place", "absent")  # columns of its own, though both sides come from one table
    sums = (
        blocks.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block"))
        .applyInPandas(_differences, "lang string, one int, other int, value bigint")
        .groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    )
    named = groups.select("lang", "source", F.col("place").alias("one"))
    pairs = named.join(named.toDF("lang", "item", "other"), "lang").where("one != other").join(sums, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = priced.where("price > lang_price").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        F.expr("(price - lang_price) * (price - lang_price) div lang_price").alias("value"),
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best_first))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top_terms))
