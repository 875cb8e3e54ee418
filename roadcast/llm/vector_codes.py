"""Compress vectors to a byte for each part, with codebooks searched in order of component sums.

By the Cauchy-Schwarz inequality two parts of length k are at least as far apart
as their sums allow: the squared gap of the sums over k. A codebook sorted by sum is therefore
searched outward from a part's own sum, until on both sides that bound strictly exceeds
the best distance found. All numbers are integers, so nothing depends on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import stored

PARTS = 4
#: Entries of a codebook: what one byte can name.
ENTRIES = 256
#: Scaled components beyond this are cut to it: squared distances would leave the range of a long.
LARGEST = 2**28
#: Parts searched together, and entries that the search adds on a side at a time.
TOGETHER, STEP = 1024, 64

#: By vector length: the entries of each part's codebook, a row for each.
Codebooks = dict[int, list[np.ndarray]]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties to the lower index) and the squared distance to it."""
    k = parts.shape[1]
    largest = max(int(np.abs(x).max(initial=0)) for x in (parts, entries))
    number = np.float64 if 4 * k * largest**2 < 2**53 else np.int64  # exact either way
    index, distance = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    entry_sums = entries.sum(axis=1)
    by_sum = np.argsort(entry_sums, kind="stable")
    entry_sums, sums = entry_sums[by_sum], parts.sum(axis=1)
    lengths, c = (entries.astype(number) ** 2).sum(axis=1), entries.T.astype(number)
    order = np.argsort(sums, kind="stable")
    for start in range(0, len(parts), TOGETHER):
        open_ = order[start : start + TOGETHER]
        x = parts[open_].astype(number)
        own = (x**2).sum(axis=1)
        low = high = int(np.searchsorted(entry_sums, sums[open_[len(open_) // 2]]))
        left = right = True
        while left or right:
            below, above = low, high
            low, high = max(low - STEP * left, 0), min(high + STEP * right, len(entries))
            window = np.sort(by_sum[np.r_[low:below, above:high]])
            d = own[:, None] - 2 * (x @ c[:, window]) + lengths[window]
            at = d.argmin(axis=1)
            found, best = window[at], d[np.arange(len(d)), at].astype(np.int64)
            better = (best < distance[open_]) | (best == distance[open_]) & (found < index[open_])
            index[open_[better]], distance[open_[better]] = found[better], best[better]
            # A side is settled for a part when the bound of its next entry strictly exceeds the best distance.
            reach = np.sqrt(distance[open_].astype(np.float64) * k) * (1 + 1e-12)
            more_left = entry_sums[low - 1] >= sums[open_] - reach if low else np.zeros(len(open_), bool)
            more_right = entry_sums[high] <= sums[open_] + reach if high < len(entries) else np.zeros(len(open_), bool)
            left, right = bool(more_left.any()), bool(more_right.any())
            still = more_left | more_right
            open_, x, own = open_[still], x[still], own[still]
    return index, distance


def _matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: their rows, and one matrix of them."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().astype(np.int64).reshape(len(rows), length)


def _cut(matrix: np.ndarray) -> list[np.ndarray]:
    """Equal consecutive parts; of a length that four doesn't divide, the first parts are one longer."""
    return np.array_split(matrix, PARTS, axis=1)


def _first_entries(rows: DataFrame) -> Codebooks:
    """Codebooks of the vectors with the smallest ids. A task passes on only as many as a codebook has entries."""
    schema = f"length int, id {rows.schema['id'].dataType.simpleString()}, v array<int>"

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict] = {}
        for batch in batches:
            ids, vectors = batch.column("id"), batch.column("v")
            for where, matrix in _matrices(vectors):
                first = held.setdefault(matrix.shape[1], {})
                limit = max(first) if len(first) >= ENTRIES else None
                for id, vector in zip(ids.take(pa.array(where)).to_pylist(), matrix):
                    if id is not None and (limit is None or id <= limit):
                        vector = vector.tolist()
                        first[id] = min(first.get(id, vector), vector)
                held[matrix.shape[1]] = dict(sorted(first.items())[:ENTRIES])
        for length, first in held.items():
            columns = [pa.array([length] * len(first), pa.int32()), pa.array(list(first), ids.type), pa.array(list(first.values()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["length", "id", "v"])

    one_each = rows.mapInArrow(smallest, schema).groupBy("length", "id").agg(F.min("v").alias("v"))
    place = F.row_number().over(Window.partitionBy("length").orderBy("id"))
    chosen = one_each.withColumn("place", place).where(F.col("place") <= ENTRIES).orderBy("length", "place").collect()
    by_length: dict[int, list] = {}
    for row in chosen:
        by_length.setdefault(row.length, []).append(row.v)
    return {length: _cut(np.array(vectors, np.int64).reshape(len(vectors), length)) for length, vectors in by_length.items()}


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts assigned to them; each task adds up its parts first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {length: [(np.zeros(len(book), np.int64), np.zeros_like(book)) for book in parts] for length, parts in books.items()}
        for batch in batches:
            for _, matrix in _matrices(batch.column("v")):
                length = matrix.shape[1]
                for part, book, (count, total) in zip(_cut(matrix), books.get(length, []), totals.get(length, [])):
                    index, _ = nearest_entries(part, book)
                    count += np.bincount(index, minlength=len(book))
                    np.add.at(total, index, part)
        found = [
            {"length": length, "part": part, "entry": int(entry), "n": int(count[entry]), "total": total[entry].tolist()}
            for length, parts in totals.items() for part, (count, total) in enumerate(parts) for entry in np.flatnonzero(count)
        ]
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("length", pa.int32()), ("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))
        ]))

    sums = rows.select("v").mapInArrow(add_up, "length int, part int, entry int, n bigint, total array<bigint>")
    longest = max(book.shape[1] for parts in books.values() for book in parts)
    components = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(longest)]) if longest else F.array().cast("array<bigint>")
    after = {length: [book.copy() for book in parts] for length, parts in books.items()}
    for row in sums.groupBy("length", "part", "entry").agg(F.sum("n").alias("n"), components.alias("total")).collect():
        book = after[row.length][row.part]
        book[row.entry] = [total // row.n for total in row.total[: book.shape[1]]]
    return after


def digest(parts: list[np.ndarray]) -> str:
    """SHA-256 of all components of one length's codebooks, in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in parts for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, scale: int = 1024, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Fit codebooks on all vectors and encode them: the id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Each component x becomes ``floor(scale * x)``. A vector has four parts, and ``code`` names the nearest entry
    for each, two hex digits a part; ``error`` is the squared distance that the code leaves, and ``label_error`` the sum of the errors
    of all vectors with an equal label, null being a label too. The codebooks start as the vectors with the 256
    smallest ids, and are improved in ``rounds`` rounds.

    Vectors that are null or hold null or non-finite components are left out. Vectors of different lengths have
    codebooks of their own. Repeated rows count each time; of rows that share an id, the smallest vector can start an
    entry, and rows without id start none. An empty table gives no rows, and other columns are ignored.
    Only the codebooks pass through the driver: 256 vectors for each length.
    """
    x = lambda column: F.greatest(F.least(F.floor(column.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    rows = vectors.where(F.col(vector_col).isNotNull() & ~bad).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector_col, x).alias("v")
    )
    rows = stored(rows, "scaled-vectors")
    books = _first_entries(rows)
    for _ in range(rounds if books else 0):
        books = _improved(rows, books)
    digests = {length: digest(parts) for length, parts in books.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, matrix in _matrices(batch.column("v")):
                length = matrix.shape[1]
                if length not in books:
                    continue
                found = [nearest_entries(part, book) for part, book in zip(_cut(matrix), books[length])]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                ids, labels = (batch.column(name).take(pa.array(where)) for name in ("id", "label"))
                errors = pa.array(sum(distance for _, distance in found))
                columns = [ids, labels, pa.array([codes[i : i + 2 * PARTS] for i in range(0, len(codes), 2 * PARTS)]), errors]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([digests[length]] * len(where))], ["id", "label", "code", "error", "codebooks_sha256"])

    id_type, label_type = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    encoded = stored(rows.mapInArrow(encode, f"id {id_type}, label {label_type}, code string, error bigint, codebooks_sha256 string"), "vector-codes")
    totals = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", "codebooks_sha256"
    )
