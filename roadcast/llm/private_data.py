"""Personal data in texts: fixed patterns, and what a linear-chain conditional random field finds beside them.

Email and IP addresses, card and phone numbers have patterns of their own. Names, postal addresses and
document numbers have none; they show by the shapes of their words and by the words around them. A
conditional random field learns both from a small table of marked sentences, and
Viterbi's algorithm finds the best labels of all words of a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "address", "id")
#: Characters decoded at a time; a longer text is a block of its own.
BLOCK = 1 << 20
#: Different words whose features a task remembers.
REMEMBERED = 200_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is taken from its beginning, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGES = ".,;:!?()[]{}<>\"'*#$%&"
#: What a label must lead by over "no personal data" at a word, beyond what the sentences taught: most texts hold less of it than they do.
CAUTION = 1.0
_MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")


# ---------------------------------------------------------------- patterns


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each @ with the characters before it that no earlier address has taken."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all email and IP addresses, card and phone numbers, by start and then kind."""
    spans = [(start, end, 0) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((*match.span(), 2))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((*match.span(), 3))
    return [(start, end, PATTERN_KINDS[kind]) for start, end, kind in sorted(spans, key=lambda span: (span[0], span[2]))]


# ---------------------------------------------------------------- the random field


def _core(word: str) -> str:
    return word.strip(_EDGES)


def word_shape(word: str) -> str:
    """Capitals as X, other letters as x, digits as d, the rest as it is; a run of letters or of over four digits is one."""
    if word.isalpha() and (word.islower() or word[1:].islower() and word[0].isupper()):
        return "x" if word.islower() else "Xx"
    shape = "".join("X" if c.isupper() else "x" if c.isalpha() else "d" if c.isdigit() else c for c in word[:40])
    return re.sub(r"X{2,}", "XX", re.sub(r"x+", "x", re.sub(r"d{5,}", "D", shape)))


def _features(word: str, known: frozenset[str]) -> tuple[str, ...]:
    core = _core(word)
    lower, end = core.lower(), word[len(word.rstrip(_EDGES)) :][:1]
    return (f"shape {word_shape(core)}", f"ends {end}", f"word {lower}{end}" if lower in known else "word")


@dataclass(frozen=True)
class Tagger:
    """Weights of the field. Label 0 is no personal data, the others are ``TAGGED_KINDS``."""

    known: frozenset[str]
    weights: dict[str, np.ndarray]  # by feature: (previous, own, next word) x label
    moves: np.ndarray  # label x next label

    def scores(self, word: str) -> np.ndarray:
        """What a word adds to the labels of the word after it, its own, and those of the word before it."""
        return sum((self.weights[f] for f in _features(word, self.known) if f in self.weights), np.zeros((3, len(self.moves))))


def shipped_examples(spark: SparkSession) -> DataFrame:
    """The library's own table of marked sentences: one column, ``marked``."""
    lines = resources.files(__package__).joinpath("private_examples.txt").read_text("utf-8").splitlines()
    return spark.createDataFrame([(line,) for line in lines if not line.startswith("# ")], "marked string")


def _labelled(marked: str) -> tuple[list[str], list[int]]:
    words, labels, at = [], [], 0
    for match in [*_MARKED.finditer(marked), None]:
        plain = marked[at : match.start() if match else None].split()
        if words and at and plain and not marked[at].isspace():
            words[-1] += plain.pop(0)  # punctuation right behind a marked stretch
        words, labels = words + plain, labels + [0] * len(plain)
        if match:
            inside = match[2].split()
            words, labels = words + inside, labels + [1 + TAGGED_KINDS.index(match[1])] * len(inside)
            at = match.end()
    return words, labels


def _exchanged(rows: list[str], times: int) -> list[str]:
    """The sentences, and each marked one again with other marked stretches in its places, so that the words around them count."""
    stretches = {kind: [m[2] for row in rows for m in _MARKED.finditer(row) if m[1] == kind] for kind in TAGGED_KINDS}
    other = lambda m, i: f"[{m[1]} {stretches[m[1]][(stretches[m[1]].index(m[2]) + i) % len(stretches[m[1]])]}]"
    return rows + [_MARKED.sub(lambda m: other(m, 5 * i), row) for i in range(1, times + 1) for row in rows if _MARKED.search(row)]


def fit_tagger(examples: DataFrame, rounds: int = 200, penalty: float = 0.02, exchanges: int = 4, max_rows: int = 10_000) -> Tagger:
    """Fit the field on at most ``max_rows`` sentences (column ``marked``), by gradient steps on their likelihood.

    Nulls and sentences without words teach nothing. Only words outside the marked stretches that two
    sentences have are features themselves, so that no name is learned by heart.
    """
    marked = [row.marked for row in examples.where("marked is not null").select("marked").orderBy("marked").limit(max_rows).collect()]
    rows = [row for row in map(_labelled, _exchanged(marked, exchanges)) if row[0]]
    n = 1 + len(TAGGED_KINDS)
    seen = Counter(word for words, labels in rows for word in {_core(w).lower() for w, label in zip(words, labels) if not label})
    known = frozenset(word for word, count in seen.items() if count > 1 and word)
    number: dict[str, int] = {}
    longest = max((len(words) for words, _ in rows), default=0)
    marks, truth, length = [], np.zeros((len(rows), longest), int), np.array([len(words) for words, _ in rows])
    for i, (words, labels) in enumerate(rows):
        truth[i, : len(words)] = labels
        for t, word in enumerate(words):
            for feature in _features(word, known):
                f = number.setdefault(feature, len(number))
                marks += [(i, t + 1 - place, 3 * f + place) for place in range(3) if 0 <= t + 1 - place < len(words)]
    weights, moves = np.zeros((3 * len(number), n)), np.zeros((n, n))
    if not rows:
        return Tagger(known, {}, moves)
    i, t, f = np.array(marks).T
    inside = np.arange(longest) < length[:, None]
    target = np.eye(n)[truth] * inside[..., None]
    # Every sentence begins and ends beside label 0.
    before = np.concatenate([np.zeros((len(rows), 1), int), truth], axis=1)
    steps = np.arange(longest + 1) <= length[:, None]
    after = np.concatenate([truth * inside, np.zeros((len(rows), 1), int)], axis=1)
    moved = np.zeros((n, n))
    np.add.at(moved, (before[steps], after[steps]), 1)
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(rounds):
        emitted = np.zeros((len(rows), longest, n))
        np.add.at(emitted, (i, t), weights[f])
        share, pairs = _marginals(emitted, moves, length)
        slope = np.zeros_like(weights)
        np.add.at(slope, f, (target - share)[i, t])
        for value, gradient, square in zip((weights, moves), (slope, moved - pairs), squares):
            gradient -= penalty * value
            square += gradient**2
            value += 0.5 * gradient / np.sqrt(square)
    return Tagger(known, {feature: weights[3 * at : 3 * at + 3] for feature, at in number.items()}, moves)


def _marginals(emitted: np.ndarray, moves: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each label is at each word, and how often each label is expected to follow each other one."""
    rows, longest, n = emitted.shape
    total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
    forward, backward = np.zeros_like(emitted), np.zeros_like(emitted)
    forward[:, 0] = moves[0] + emitted[:, 0]
    for t in range(1, longest):
        forward[:, t] = total(forward[:, t - 1, :, None] + moves, 1) + emitted[:, t]
    backward[np.arange(rows), length - 1] = moves[:, 0]
    for t in range(longest - 2, -1, -1):
        going_on = total(moves + (emitted[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where((t < length - 1)[:, None], going_on, backward[:, t])
    whole = total(forward[:, 0] + backward[:, 0], 1)
    share = np.exp(forward + backward - whole[:, None, None]) * (np.arange(longest) < length[:, None])[..., None]
    pairs = np.zeros((n, n))
    pairs[0] += share[:, 0].sum(axis=0)
    pairs[:, 0] += share[np.arange(rows), length - 1].sum(axis=0)
    for t in range(1, longest):
        both = forward[:, t - 1, :, None] + moves + (emitted[:, t] + backward[:, t])[:, None, :] - whole[:, None, None]
        pairs += np.exp(both[t < length]).sum(axis=0)
    return share, pairs


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of a chain of words that begins and ends beside label 0 (Viterbi), ties to the lower label.

    Where label 0 leads by more than any neighbours could make up for, every best chain has it. This cuts the
    chain into short stretches, and all of them advance together, a word at a time.
    """
    around = moves[:, :, None] + moves[None]  # before x label x after
    most = (around - around[:, :1]).max(axis=(0, 2))
    unsettled = (scores[:, 1:] + most[1:] >= scores[:, :1]).any(axis=1)
    labels = np.zeros(len(scores), np.int8)
    edges = np.flatnonzero(np.diff(unsettled, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    came_from = np.zeros(scores.shape, np.int8)
    best = np.zeros((len(starts), len(moves)))
    for t in range(lengths[0] if len(lengths) else 0):
        n = np.searchsorted(-lengths, -t)  # stretches longer than t
        at = starts[:n] + t
        ways = best[:n, :, None] + moves if t else np.broadcast_to(moves[:1], (n, 1, len(moves)))
        came_from[at] = ways.argmax(axis=1)
        best[:n] = ways.max(axis=1) + scores[at]
    last = (best + moves[:, 0]).argmax(axis=1)
    for t in range(lengths[0] - 1 if len(lengths) else -1, -1, -1):
        n = np.searchsorted(-lengths, -t)
        at = starts[:n] + t
        labels[at] = last[:n]
        if t:
            last[:n] = came_from[at, last[:n]]
    return labels


def label_words(number: np.ndarray, remember: _Remembered, moves: np.ndarray) -> np.ndarray:
    """Labels of words given by their numbers; 0 stands between texts, and at the end."""
    table = remember.table()
    scores = table[number, 1] + [CAUTION, *[0.0] * len(TAGGED_KINDS)]
    scores[1:] += table[number[:-1], 0]
    scores[:-1] += table[number[1:], 2]
    scores[number == 0] = [0.0, *[-1e6] * len(TAGGED_KINDS)]
    return best_labels(scores, moves)


def _tagged(texts: list[str], tagger: Tagger, remember: _Remembered) -> list[list[tuple[int, int, str]]]:
    """What the field finds in each text: neighbouring words with one label are one span, without punctuation at its ends."""
    numbers, bounds = [], [0]
    for text in texts:
        numbers.extend(map(remember.number, text.split()))
        numbers.append(0)
        bounds.append(len(numbers))
    labels = label_words(np.array(numbers), remember, tagger.moves)
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    hits = np.flatnonzero(labels)
    for i in np.unique(np.searchsorted(bounds, hits, side="right") - 1):
        own = labels[bounds[i] : bounds[i + 1]]
        changes = np.flatnonzero(np.diff(own, prepend=0))
        places = [match.span() for match in re.finditer(r"\S+", texts[i])]
        for a, b in zip(changes, [*changes[1:], len(own)]):
            if own[a]:
                start, end = places[a][0], places[b - 1][1]
                stretch = texts[i][start:end]
                start, end = start + len(stretch) - len(stretch.lstrip(_EDGES)), end - len(stretch) + len(stretch.rstrip(_EDGES))
                if start < end:
                    found[i].append((start, end, TAGGED_KINDS[own[a] - 1]))
    return found


class _Remembered:
    """Words by number, with their scores. Words with equal features share a number; 0 is no word."""

    def __init__(self, tagger: Tagger):
        self.rows, self.of_features = [np.zeros((3, len(tagger.moves)))], {}

        @lru_cache(maxsize=REMEMBERED)
        def number(word: str) -> int:
            features = tuple(f for f in _features(word, tagger.known) if f in tagger.weights)
            if features not in self.of_features:
                self.of_features[features] = len(self.rows)
                self.rows.append(tagger.scores(word))
            return self.of_features[features]

        self.number = number

    def table(self) -> np.ndarray:
        return np.array(self.rows)


def find_private_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each text: its id, ``found`` by patterns, and ``spans``, which also has what the field finds.

    Both are arrays of (``kind``, ``start``, ``end``) by start, in code points, the end exclusive. What the field
    finds never replaces or overlaps what a pattern found. Null and empty texts have empty arrays, repeated rows are
    searched each time, an empty table gives no rows, and other columns are ignored. Texts are searched whole.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, *TAGGED_KINDS))}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember = _Remembered(tagger)
        for batch in batches:
            ids, start = batch.column(0), 0
            while start < len(ids):
                texts, size = [], 0
                while start + len(texts) < len(ids) and size < BLOCK:
                    texts.append(batch.column(1)[start + len(texts)].as_py() or "")
                    size += len(texts[-1])
                base = [pattern_spans(text) for text in texts]
                both = [
                    sorted(own + [x for x in more if all(x[1] <= a or b <= x[0] for a, b, _ in own)], key=lambda x: (x[0], order[x[2]]))
                    for own, more in zip(base, _tagged(texts, tagger, remember))
                ]
                columns = [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in side], span) for side in (base, both)]
                yield pa.RecordBatch.from_arrays([ids.slice(start, len(texts)), *columns], ["id", "found", "spans"])
                start += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, found {spans}, spans {spans}").withColumnRenamed("id", id_col)
