"""Divergence of sources and vector codes against plain restatements of what they compute."""

import hashlib
import re
from collections import Counter, defaultdict
from math import floor

import numpy as np
import pyarrow as pa

from roadcast.llm import source_divergence as D
from roadcast.llm import vector_codes as V

DOCS = "doc_id bigint, text string, lang string, source string, price string, rank int"


def expected_divergence(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x80" else c for c in term) for term in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def prices(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        whole = prices(sum(groups.values(), Counter()))
        priced = {source: prices(c) for source, c in groups.items()}
        for source, p in priced.items():
            pair = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in priced.items() if other != source]
            term = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def divergence(spark, rows, **options):
    table = spark.createDataFrame([(*row, "clash", 7) for row in rows], DOCS)
    return sorted(map(tuple, D.source_divergence(table, **options).select("lang", "source", "part", "item", "value", "rank").collect()))


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["Straße", "ÉTÉ", "the", "The", "a", "don't", "x1y", "日本", "of", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (i, " ".join(rng.choice(words, rng.integers(1, 30), p=np.arange(30, 0, -1) / 465)), ["en", "de", None][i % 3], ["a", "b", "c", None, "é"][i % 5])
        for i in range(90)
    ]
    rows += [(100, None, "en", "silent"), (101, "", "en", "silent"), (102, "7 !", "xx", "s"), (103, "once", "xx", "t"), rows[0]]
    expected = expected_divergence(rows)
    assert {row[2] for row in expected} == {"pair", "term"}
    assert divergence(spark, rows) == expected
    # Products of a few columns at a time give the same sums.
    monkeypatch.setattr(D, "WIDTH", 8)
    prices = rng.integers(1, 50, (40, 5))
    sums = np.zeros((5, 5), np.int64)
    D._add_products(prices, sums)
    assert sums.tolist() == [[int(((prices[:, a] - prices[:, b]) ** 2 // prices[:, b]).sum()) for b in range(5)] for a in range(5)]


def test_only_the_highest_terms_and_no_rows_without_documents(spark):
    rows = [(i, "one two three four " + "five " * (i % 2), "en", "ab"[i % 2]) for i in range(8)]
    assert divergence(spark, rows, top_terms=1) == expected_divergence(rows, top=1)
    assert divergence(spark, []) == []


def expected_codes(rows, rounds=4):
    kept = [(i, [floor(1024 * float(x)) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 4
    part = lambda v, p: v[p * size : (p + 1) * size]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = [v for _, v, _ in sorted(kept)[:256]]
    books = [[part(v, p) for v in first] for p in range(4)]
    nearest = lambda x, book: min((distance(x, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(part(v, p), book)[1]].append(part(v, p))
            for i, parts in members.items():
                book[i] = [sum(column) // len(parts) for column in zip(*parts)]
    found = {i: [nearest(part(v, p), books[p]) for p in range(4)] for i, v, _ in kept}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = Counter()
    for i, _, label in kept:
        by_label[label] += errors[i]
    sha = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{n:02x}" for _, n in found[i]), errors[i], by_label[label], sha) for i, _, label in kept)


def codes(spark, rows):
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id bigint, embedding array<double>, label int, code string")
    return sorted(map(tuple, V.compress_vectors(table).collect()))


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i * 7 % 601, (rng.normal(size=8) * [1, 1, 0.01, 3, 1, 1, 0, 0]).tolist(), [0, 1, None][i % 3]) for i in range(400)]
    rows += [(1000, rows[5][1], 1), (1001, None, 1), (1002, [None] * 8, 1), (1003, [float("nan")] * 8, 0), (1004, [1.0] * 7 + [float("inf")], 0)]
    assert codes(spark, rows) == expected_codes(rows)


def test_the_search_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(4)
    for largest, k in ((4, 3), (2000, 16), (2**28, 16), (3, 0)):
        parts, entries = (rng.integers(-largest, largest + 1, (n, k)) for n in (700, 256))
        index, distance = V.nearest_entries(parts, entries)
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_vectors_have_codes(spark):
    assert codes(spark, []) == []
    assert codes(spark, [(1, None, None)]) == []
    rows = [(1, [1.0, 2.0], None), (2, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (None, [9.0] * 5, 1), (3, [], 2), (2, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (4, [1e30] * 5, 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = V.compress_vectors(table).collect()
    assert len(found) == len(rows)
    assert {row.vec_id: row.code for row in found}[3] == "00000000"


def test_counts_are_passed_on_within_a_batch(monkeypatch):
    monkeypatch.setattr(D, "HELD", 100)
    texts = [" ".join(chr(97 + i % 26) + chr(97 + k % 26) + chr(97 + k // 26) for k in range(60)).encode() for i in range(30)]
    batch = pa.record_batch([pa.array(["en"] * 30), pa.array(["a", "b"] * 15), pa.array(texts)], ["lang", "source", "text"])
    parts = list(D._count([batch]))
    assert max(map(len, parts)) <= 160
    found = Counter()
    for lang, source, term, n, n_docs in (row.values() for part in parts for row in part.to_pylist()):
        assert lang == "en" and n == n_docs
        found[source, term] += n
    assert found == Counter((("a", "b")[i % 2], term) for i, text in enumerate(texts) for term in text.split())
