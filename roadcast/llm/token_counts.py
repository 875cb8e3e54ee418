"""Token counts of whole texts by a transducer compiled from a subword model.

The subword model (a sentencepiece BPE model) is compiled, state by state as
texts need it, into a deterministic finite-state transducer over characters.
Its transitions carry the change in the number of tokens of the text read so
far. A state holds, for every suffix that may still grow into a piece, the last
token before that suffix; a token may follow another only if merging their
joined characters gives back exactly these two.

No piece joins a word to the space after it, so every run of spaces with the
word behind it starts in the start state. The map of such a chunk is therefore
one number, and the maps of a text's chunks compose by a running sum.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # what the model writes for a space
#: Remembered chunks, and compiled states, of a worker; beyond that they are built anew.
CHUNKS, STATES = 1_000_000, 400_000
#: What a string can be: a piece, the beginning of a longer one, or both.
PIECE, GROWING = 1, 2
#: The score of a pair that no piece joins.
NEVER = float("-inf")


class State(dict):
    """A state of the transducer: character -> (next state, tokens gained); transitions are made on first use."""

    __slots__ = ("live", "machine")

    def __init__(self, machine: TokenCounter, live: tuple):
        self.machine, self.live = machine, live

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = made = self.machine.transition(self.live, char)
        return made


class TokenCounter(dict):
    """Chunk -> number of tokens, computed by running the transducer over chunks not met before."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ordinary = [
            i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.score):
            raise ValueError(f"{model_file} has pieces that reach past a space; its words can't be counted apart")
        # Pieces never hold a line break in common models; then lines can be counted apart as well.
        stop = "" if any("\n" in piece for piece in self.score) else "\n"
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}{stop}]*|[^{SPACE}{stop}]+" + (f"|{stop}" if stop else "")).findall
        self.kinds = dict.fromkeys((piece[:n] for piece in self.score for n in range(1, len(piece))), GROWING)
        for piece in self.score:
            self.kinds[piece] = self.kinds.get(piece, 0) | PIECE
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.states: dict[tuple, State] = {}
        self.follows: dict[tuple, bool] = {}
        self.built: dict[str, list | None] = {}
        self.start = self.state((("", None, 0),))
        gc.collect()

    def state(self, live: tuple) -> State:
        return self.states.get(live) or self.states.setdefault(live, State(self, live))

    def steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How merging builds a piece: the score of each merge, and the first and last symbol before it; None if it never does."""
        if piece not in self.built:
            parts, steps = list(piece), []
            while len(parts) > 1:
                best, at = max((self.score.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == NEVER:
                    break
                steps.append((best, parts[0], parts[-1]))
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            self.built[piece] = [*steps, (NEVER, piece, piece)] if len(parts) == 1 else None
        return self.built[piece]

    def may_follow(self, last: str | None, token: str) -> bool:
        known = self.follows.get((last, token))
        if known is None:
            known = self.follows[last, token] = self._stay_apart(last, token)
        return known

    def _stay_apart(self, last: str | None, token: str) -> bool:
        """Whether merging builds both tokens side by side, without ever joining symbols across their border."""
        right = self.steps(token)
        if right is None or last is None:
            return right is not None
        left, i, j = self.steps(last), 0, 0
        while True:
            (score, _, before), (other, after, _) = left[i], right[j]
            across = self.score.get(before + after, NEVER)
            if across > score and across >= other:  # of equal scores, the leftmost pair goes first
                return False
            if score == other == NEVER:
                return True
            if score >= other:
                i += 1
            else:
                j += 1

    def transition(self, live: tuple, char: str) -> tuple[State, int]:
        if char not in self.score:  # written as its bytes; no piece crosses it
            return self.start, len(char.encode())
        kept, token, gained, kinds = [], None, 0, self.kinds
        for suffix, last, n in live:
            piece = suffix + char
            kind = kinds.get(piece)
            if kind is None:
                continue
            if token is None and kind & PIECE and self.may_follow(last, piece):
                token, gained = piece, n + 1
            if kind & GROWING:
                kept.append((piece, last, n))
        return self.state((*((piece, last, n - gained) for piece, last, n in kept), ("", token, 0))), gained

    def __missing__(self, chunk: str) -> int:
        state, total = self.start, 0
        for char in chunk:
            state, gained = state[char]
            total += gained
        if len(chunk) <= 40:
            self[chunk] = total
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, without begin or end tokens; 0 for null and empty texts."""
        if not text:
            return 0
        if len(self) > CHUNKS:
            self.clear()
        if len(self.states) > STATES:
            self.forget()
        return sum(map(self.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def counter(model_file: str) -> TokenCounter:
    """One transducer per model and worker process."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, bytes, tokens, and whether it has more than ``limit`` tokens.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted
    each for itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_file).count
        gc.disable()  # states refer to each other and stay; scanning them for garbage again and again takes a third of the time
        for batch in batches:
            n_tokens = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n_tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
