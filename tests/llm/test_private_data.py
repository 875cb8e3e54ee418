"""Personal data: patterns against their regular expressions, the random field against all labelings. People and numbers are made up."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from roadcast.llm import private_data as P
from roadcast.llm import queries as Q


@pytest.fixture(scope="module")
def tagger(spark):
    return P.fit_tagger(P.shipped_examples(spark))


def by_expression(text):
    """The patterns as plain regular expressions, which search from every character."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(d[::-1])) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), i, m.end()) for i, (pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m[0])]
    return [(start, end, P.PATTERN_KINDS[i]) for start, i, end in sorted(found)]


def test_patterns_equal_their_expressions():
    cases = [
        "a.b+c@mail.example.com, x@y, @z.com, a@b@c.de and a@b.c.d@e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 0000255.1.1.1",
        "4111 1111 1111 1111 4111-1111-1111-1111 411111111111111 4  111", "+1 (555) 555-0100. +49 30 123456789012345 +1+2 +12345678", "", "é@é.com é1.1.1.1é",
    ]
    rng = np.random.default_rng(1)
    cases += ["".join(rng.choice(list("a1@.+- 4(é\n"), 60, p=[0.1, 0.25, 0.1, 0.15, 0.08, 0.07, 0.1, 0.05, 0.02, 0.03, 0.05])) for _ in range(3000)]
    cases += [" ".join(f"{n:016d}" for n in rng.integers(10**15, 10**16, 30)).replace(" ", " | ") for _ in range(20)]
    for text in cases:
        assert P.pattern_spans(text) == by_expression(text), text
    assert {kind for text in cases for _, _, kind in P.pattern_spans(text)} == set(P.PATTERN_KINDS)


def test_long_runs_take_no_longer_than_they_are():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "1 " * 150_000, "@" * 300_000):
        P.pattern_spans(text)


def test_labels_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 6):
        for _ in range(30):
            scores, moves = rng.normal(size=(n, 4)) * rng.choice([0.3, 2]), rng.normal(size=(4, 4))
            value = lambda y: moves[0, y[0]] + sum(scores[t, y[t]] for t in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:])) + moves[y[-1], 0]
            found = P.best_labels(scores, moves)
            assert value(found) == pytest.approx(max(map(value, itertools.product(range(4), repeat=n))))


def test_expected_labels_equal_a_sum_over_all():
    rng = np.random.default_rng(3)
    emitted, moves, length = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    share, pairs = P._marginals(emitted, moves, length)
    expected_share, expected_pairs = np.zeros_like(share), np.zeros_like(pairs)
    for i, n in enumerate(length):
        chains = list(itertools.product(range(3), repeat=n))
        weight = np.array([np.exp(sum(emitted[i, t, y[t]] for t in range(n)) + sum(moves[a, b] for a, b in zip((0, *y), (*y, 0)))) for y in chains])
        for y, w in zip(chains, weight / weight.sum()):
            for t in range(n):
                expected_share[i, t, y[t]] += w
            for a, b in zip((0, *y), (*y, 0)):
                expected_pairs[a, b] += w
    assert np.allclose(share, expected_share) and np.allclose(pairs, expected_pairs)


def test_the_field_finds_what_patterns_cannot(spark, tagger):
    texts = {
        1: "Good morning. My name is Erika Sandberg, and I am new here.",
        2: "Address: 63 Forest Lane, and SSN: 601-22-7788.",
        3: "The erst of Thonor and the road. This is on the line, with 12 others. My name is on the list.",
        4: None, 5: "", 6: "Write to me@example.org or call +1 (555) 555-0100.",
    }
    table = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], "doc_id bigint, text string, spans string")
    found = {row.doc_id: row for row in P.find_private_data(table, tagger).collect()}
    stretch = lambda i, spans: [(s.kind, texts[i][s.start : s.end]) for s in spans]
    assert stretch(1, found[1].spans) == [("name", "Erika Sandberg")] and not found[1].found
    assert stretch(2, found[2].spans) == [("address", "63 Forest Lane"), ("id", "601-22-7788")]
    assert [found[i].spans for i in (3, 4, 5)] == [[], [], []]
    assert stretch(6, found[6].spans) == stretch(6, found[6].found) == [("email", "me@example.org"), ("phone", "+1 (555) 555-0100")]
    assert P.find_private_data(table.limit(0), tagger).count() == 0


def test_unseen_people_and_places(spark, tagger):
    """In the known sentences, names and numbers that the field has never seen are found, and plain words rarely marked."""
    unseen = {"name": "Birgit Sorensen", "address": "52 Willow Crescent", "id": "540-11-9082"}
    rows = [P._labelled(P._MARKED.sub(lambda m: f"[{m[1]} {unseen[m[1]]}]", row.marked)) for row in P.shipped_examples(spark).collect()]
    remember = P._Remembered(tagger)
    found = np.concatenate([P.label_words(np.array([*map(remember.number, words), 0]), remember, tagger.moves)[:-1] for words, _ in rows])
    labels = np.concatenate([labels for _, labels in rows])
    recall, false = (found == labels)[labels > 0].mean(), (found > 0)[labels == 0].mean()
    assert recall > 0.85 and false < 0.005, (recall, false)


def test_a_field_without_examples_finds_nothing(spark):
    model = P.fit_tagger(spark.createDataFrame([(None,), ("",)], "marked string"))
    table = spark.createDataFrame([(1, "My name is Erika Sandberg")], "doc_id bigint, text string")
    assert P.find_private_data(table, model).first().spans == []


def test_counts_and_digests_of_documents(spark, scratch):
    texts = [(1, "a@b.com 1.2.3.4, 4111111111111111 +1 (555) 555-0100 My name is Erika Sandberg."), (2, None), (3, "nothing")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {row.doc_id: row for row in Q.private_documents(spark, scratch).collect()}
    base = "email:0:7,ip:8:15,card:17:33,phone:34:51"
    assert found[1][1:] == (1, 1, 1, 1, hashlib.sha256(base.encode()).hexdigest(), f"{base},name:63:77")
    assert found[2][1:] == found[3][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
