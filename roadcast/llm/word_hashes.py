"""Hashes of all words, and of runs of words, in many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The bytes that separate words: space, and tab to carriage return.
SEPARATORS = bytes((0x20, *range(0x09, 0x0E)))
#: Texts are gathered into blocks of about so many bytes; a longer text is a block of its own. Hashing a block takes some sixty times its size.
BLOCK = 1 << 18
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Two odd bases for sums of hashes over consecutive words.
BASES = tuple(int(x) | 1 for x in _RANDOM.integers(2**62, 2**63, 2))
_BYTE_BASE = int(_RANDOM.integers(2**62, 2**63)) | 1
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        made = np.full(max(n, 1 << 16), base, np.uint64)
        made[0] = 1
        made = np.multiply.accumulate(made)
        if n <= 2 * BLOCK:
            _powers[base] = made
        return made
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each span of ``values`` that depends on its values and their order, not on where it stands."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n)[:n], out=sums[1:])
    inverse = pow(base, -1, 2**64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, n + 1)[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into blocks of bounded size: (index of the first text, texts in UTF-8)."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        if block and size + len(data) > BLOCK:
            yield first, block
            first, block, size = i, [], 0
        block.append(data)
        size += len(data)
    if block:
        yield first, block


class Words:
    """The words of a block of texts: ``hashes``, and ``bounds``, where each text's words begin and end among them."""

    def __init__(self, texts: list[bytes], lower: bool = False, hashed: bool = True):
        self.data = b" ".join(texts) + b" "
        array = np.frombuffer(self.data, np.uint8)
        inside = _IS_WORD[array]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        if not hashed:
            return
        self.hashes = span_hashes(_BYTE_VALUES[_LOWER[array] if lower else array], self.starts, self.ends, _BYTE_BASE)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
