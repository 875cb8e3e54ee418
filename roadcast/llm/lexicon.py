"""A minimal acyclic transducer from words to outputs, in flat arrays that can be memory-mapped.

States with the same future are stored once, so words share both beginnings and
endings. Every transition also holds how many words come before those behind it;
the numbers along a word's path add up to its rank in byte order, and the rank
selects its output.
"""

from __future__ import annotations

import mmap
import struct
from array import array
from bisect import bisect_left

HEADER = struct.Struct("<4I")
#: Bytes of a word's beginning, and how many beginnings a reader remembers the way of.
BEGINNING, BEGINNINGS = 5, 100_000


def compile_lexicon(outputs: dict[bytes, bytes]) -> bytes:
    """The transducer of ``outputs`` (word -> output) as one block of bytes; built in one pass over the sorted words."""
    words = sorted(outputs)
    first = array("I")  # by state: its first edge
    labels, targets, skips = array("I"), array("I"), array("I")  # by edge: byte << 1 | final; next state; words before
    known: dict[tuple, tuple[int, int]] = {}  # a state's edges -> (state, words behind it)

    def freeze(node: list) -> tuple[int, int]:
        """Give a finished state its number, or that of an equal one."""
        key = tuple(map(tuple, node))
        if key not in known:
            before = 0
            first.append(len(labels))
            for byte, final, target, behind in node:
                labels.append(byte << 1 | final)
                targets.append(target)
                skips.append(before)
                before += final + behind
            known[key] = (len(first) - 1, before)
        return known[key]

    path: list[list] = [[]]  # unfinished states along the last word; an edge is [byte, final, target, words behind]

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            done = path.pop()
            path[-1][-1][2:] = freeze(done)

    last = b""
    for word in words:
        if not word:
            continue
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        for i in range(shared, len(word)):
            path[-1].append([word[i], int(i == len(word) - 1), 0, 0])
            path.append([])
        last = word
    close(0)
    root, _ = freeze(path[0])
    first.append(len(labels))
    ends, data = array("I", [0]), bytearray()
    for word in words:
        if word:
            data += outputs[word]
            ends.append(len(data))
    return HEADER.pack(root, len(first), len(labels), len(ends)) + b"".join(
        part.tobytes() for part in (first, labels, targets, skips, ends)
    ) + bytes(data)


class Lexicon:
    """Reads a compiled lexicon in place, from a file that all processes of a machine share."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            view = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        self.root, states, edges, ends = HEADER.unpack_from(view)
        at, parts = HEADER.size, []
        for n in (states, edges, edges, edges, ends):
            parts.append(view[at : at + 4 * n].cast("I"))
            at += 4 * n
        self.first, self.labels, self.targets, self.skips, self.ends = parts
        self.data = view[at:]
        self.begun: dict[bytes, tuple[int, int, int] | None] = {}

    def _walk(self, at: tuple[int, int, int] | None, part: bytes) -> tuple[int, int, int] | None:
        """State, rank and finality after reading ``part`` from ``at``, or None if no word goes on like this."""
        if at is None:
            return None
        first, labels = self.first, self.labels
        state, rank, final = at
        for byte in part:
            end = first[state + 1]
            edge = bisect_left(labels, byte << 1, first[state], end)
            if edge == end or labels[edge] >> 1 != byte:
                return None
            rank += final + self.skips[edge]
            final, state = labels[edge] & 1, self.targets[edge]
        return state, rank, final

    def get(self, word: bytes) -> bytes | None:
        """The word's output, or None if the lexicon lacks it."""
        beginning = word[:BEGINNING]
        if beginning not in self.begun:
            if len(self.begun) >= BEGINNINGS:
                self.begun.clear()
            self.begun[beginning] = self._walk((self.root, 0, 0), beginning)
        at = self._walk(self.begun[beginning], word[BEGINNING:])
        return bytes(self.data[self.ends[at[1]] : self.ends[at[1] + 1]]) if at and at[2] else None
