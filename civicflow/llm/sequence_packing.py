"""Packing documents into training sequences under several limits at once.

A sequence has room for so many tokens, so many documents and so much attention (the sum of squared lengths, since
documents don't attend to each other). Pieces are placed from long to short, each in the open sequence where the
weighted norm of what is left afterwards is least, and in a new one only if none can take it.
"""

from __future__ import annotations

import math
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civicflow.llm.token_ids import tokenizer_at

# Pieces sorted together; this bounds a task's memory, not what gets packed.
_SORTED_AT_ONCE = 16_384


class OpenSequences:
    """Every sequence of one task that still has room, those with equal room together.

    A row stands for all sequences with the same room for tokens and documents. The best of a row has the least room
    for attention that suffices, so work grows with the rows and not with the sequences.
    """

    def __init__(self, limits: tuple[int, int, int], weights: tuple[float, float, float], first_id: int):
        self._limits, self._scale, self._next = limits, [w / limit**2 for w, limit in zip(weights, limits)], first_id
        # Per row: room for tokens, for documents, and the least and most room for attention.
        self._rows = np.zeros((4, 64), np.int64)
        self._keys: list[tuple[int, int]] = []
        self._at: dict[tuple[int, int], int] = {}
        self._attention: dict[tuple[int, int], list[int]] = {}
        self._ids: dict[tuple[int, int, int], array] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        room = self._best(length)
        if room is None:
            room, found, self._next = self._limits, self._next, self._next + 1
        else:
            found = self._take(room)
        left = (room[0] - length, room[1] - 1, room[2] - length * length)
        if all(left):
            self._put(left, found)
        return found, self._limits[0] - room[0]

    def _best(self, length: int) -> tuple[int, int, int] | None:
        """The room of the open sequences that a piece fits best, None if it fits none."""
        tokens, documents, least, most = self._rows[:, : len(self._keys)]
        fits = np.flatnonzero((tokens >= length) & (most >= length * length))
        if not len(fits):
            return None

        def norm(t, d, a):
            t, d, a = t - length, d - 1, a - length * length
            return self._scale[0] * t * t + self._scale[1] * d * d + self._scale[2] * a * a

        # A row's norm is at least that of its least room for attention, and is worked out only if it may be the best.
        norms = norm(tokens[fits], documents[fits], np.maximum(least[fits], length * length))
        while True:
            at = int(norms.argmin())
            key = self._keys[fits[at]]
            rooms = self._attention[key]
            room = (*key, rooms[bisect_left(rooms, length * length)])
            exact = norm(*room)
            if exact <= norms[at]:
                return room
            norms[at] = exact

    def _put(self, room: tuple[int, int, int], sequence: int) -> None:
        if room in self._ids:
            self._ids[room].append(sequence)
            return
        self._ids[room] = array("q", [sequence])
        key = room[:2]
        if key not in self._at:
            if len(self._keys) == self._rows.shape[1]:
                self._rows = np.hstack([self._rows, np.zeros_like(self._rows)])
            self._at[key], self._attention[key] = len(self._keys), []
            self._keys.append(key)
        insort(self._attention[key], room[2])
        self._show(key)

    def _take(self, room: tuple[int, int, int]) -> int:
        sequence = self._ids[room].pop()
        if self._ids[room]:
            return sequence
        del self._ids[room]
        key = room[:2]
        rooms = self._attention[key]
        del rooms[bisect_left(rooms, room[2])]
        if rooms:
            self._show(key)
        else:  # the last row takes the place of the empty one
            at, last = self._at.pop(key), self._keys.pop()
            del self._attention[key]
            if last != key:
                self._keys[at], self._at[last] = last, at
                self._show(last)
        return sequence

    def _show(self, key: tuple[int, int]) -> None:
        self._rows[:, self._at[key]] = (*key, self._attention[key][0], self._attention[key][-1])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 1024,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Pack every whole document (its ids and ``end_id``) into sequences of at most ``length`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents longer than a
    sequence, or than ``max_attention`` allows, are cut, and then only their first piece is shorter than that. Each task packs the documents that
    it reads, so nothing is shuffled and no sequence is shared; a task leaves at most a few sequences part-filled.
    A NULL or empty text is its end id alone. Repeated rows are packed each time. The other columns are not read.
    """
    limits = (length, max_documents or length, max_attention or length * length)
    longest = min(length, math.isqrt(limits[2]))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_at(tokenizer_file)
        end = np.array([end_id], "<u4")
        open_ = OpenSequences(limits, weights, TaskContext.get().partitionId() << 40)

        def placed(pieces: list[tuple]) -> pd.DataFrame:
            pieces.sort(key=lambda p: -p[3])
            rows = [(*p, *open_.place(p[3])) for p in pieces]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        waiting: list[tuple] = []
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                packed = tokenizer.encode(text) if text else b""
                ids = np.concatenate((np.frombuffer(packed, tokenizer.dtype).astype("<u4"), end))
                cuts = [0, *range(len(ids) % longest or longest, len(ids) + 1, longest)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    waiting.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                if len(waiting) >= _SORTED_AT_ONCE:
                    yield placed(waiting)
                    waiting = []
        if waiting:
            yield placed(waiting)

    return docs.select("doc_id", "text").mapInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
