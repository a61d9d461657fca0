"""Streaming state that counts each message once, without remembering every message.

A topic partition numbers its messages, so the numbers seen so far mostly form one unbroken range. State is kept per
block of offsets: the ranges seen, and the totals of the block's reports. A full block is left with a single range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from civicflow.functions.measures import MEASURES

# Offsets per block. A partition's newest block takes all its new messages, so partitions set the parallelism.
BLOCK = 65_536
_FLAGS = ", ".join(f"{m} bigint" for m in MEASURES)
TOTALS_SCHEMA = f"partition int, block bigint, commarea_year string, {_FLAGS}"


def unseen(offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the sorted ranges [start, stop)."""
    at = np.searchsorted(starts, offsets, side="right") - 1
    return (at < 0) | (offsets >= np.concatenate((stops, [0]))[at])


def with_offsets(offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted ranges after adding offsets that none of them holds; ranges that touch become one."""
    starts, stops = np.sort(np.concatenate((starts, offsets))), np.sort(np.concatenate((stops, offsets + 1)))
    apart = starts[1:] != stops[:-1]
    return starts[np.concatenate(([True], apart))], stops[np.concatenate((apart, [True]))]


class BlockTotals(StatefulProcessor):
    """Per (partition, block): emits the new totals of each ``AA_YYYY`` key that a micro-batch changed.

    Input rows have offset, commarea_year (NULL for messages that do not count) and a flag per measure.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "starts array<bigint>, stops array<bigint>")
        self._totals = handle.getMapState("totals", "commarea_year string", _FLAGS)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        starts, stops = np.empty(0, np.int64), np.empty(0, np.int64)
        if self._seen.exists():
            starts, stops = (np.array(side, np.int64) for side in self._seen.get())
        changed: dict[str, np.ndarray] = {}
        for part in rows:
            part = part.drop_duplicates("offset")
            part = part[unseen(part["offset"].to_numpy(np.int64), starts, stops)]
            if part.empty:
                continue
            starts, stops = with_offsets(part["offset"].to_numpy(np.int64), starts, stops)
            for name, counts in part.groupby("commarea_year")[list(MEASURES)].sum().iterrows():
                changed[name] = changed.get(name, 0) + counts.to_numpy(np.int64)
        if len(starts):
            self._seen.update((starts.tolist(), stops.tolist()))
        out = []
        for name, counts in changed.items():
            if self._totals.containsKey((name,)):
                counts = counts + np.array(self._totals.getValue((name,)), np.int64)
            total = tuple(counts.tolist())
            self._totals.updateValue((name,), total)
            out.append((*key, name, *total))
        yield pd.DataFrame(out, columns=["partition", "block", "commarea_year", *MEASURES])

    def close(self) -> None:
        pass
