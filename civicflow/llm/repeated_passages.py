"""Passages that stand more than once in a corpus, byte for byte, found with longest-previous-factor arrays.

A passage of ``length`` bytes at some place is a *window*. Of the short grams inside a window, the one with the smallest
hash is its anchor. Neighbouring windows mostly share their anchor, so a text falls into strings of windows with one
anchor each, and equal windows always have equal anchors, wherever they stand. Most strings are then settled by hashes
alone: an anchor that only one string has can repeat only with that whole string.

Strings that share an anchor and differ are compared byte for byte. Blocks of them get a suffix array. In suffix order a
suffix has its longest earlier match at the previous or the next smaller position; it is a later copy if that match covers
a whole window. An anchor with so many different strings that no block should hold them has its windows grouped by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shingles import mix
from civicflow.sources.staging import staged

# Bytes hashed at once; longer texts are taken in overlapping pieces.
CHUNK = 1 << 20
# Bytes of text in one suffix array, unless a single anchor has more.
BLOCK = 1 << 20
# A place in a text: first window in the upper bits, number of windows in the lower.
_COUNT_BITS = 16
_COUNT = (1 << _COUNT_BITS) - 1
_KEY = ["doc", "print"]
_random = np.random.default_rng(11)
_LETTERS = _random.integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))), dtype=np.uint64)


class RunHashes:
    """Hashes of any run of bytes of a text, each from two prefix sums; ``kind`` 0 and 1 give independent ones."""

    def __init__(self, data: np.ndarray, kind: int):
        base = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[kind]
        size = 1 << max(1, len(data)).bit_length()
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[kind][data] * _powers(base, size)[: len(data)], dtype=np.uint64)))
        self._back = _powers(pow(base, -1, 1 << 64), size)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._back[start] + (stop - start).astype(np.uint64))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima of blocks."""
    blocks = np.concatenate((values, np.full(-len(values) % width, ~np.uint64(0)))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def anchored_strings(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Strings of windows with one anchor in joined texts that end at ``ends``: anchor, content hash, start, windows."""
    gram = max(1, length // 4)
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none
    places = np.arange(len(data) - gram + 1)
    hashes = RunHashes(data, 0).of(places, places + gram)
    # The place in the lower bits tells which gram was least, the first one if hashes are equal.
    low = np.uint64((1 << 22) - 1)
    chosen = _window_minima((hashes & ~low) | places.astype(np.uint64), length - gram + 1) & low
    steps = np.zeros(len(chosen) + 1, np.int64)
    for end in ends[:-1]:  # windows that reach into the next text do not count
        steps[max(0, end - length + 1)] += 1
        steps[min(end, len(chosen))] -= 1
    inside = np.cumsum(steps[:-1]) == 0
    change = np.flatnonzero((chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])) + 1
    starts = np.concatenate(([0], change))
    counts = np.diff(np.concatenate((starts, [len(chosen)])))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    content = RunHashes(data, 1).of(starts, starts + counts + length - 1)
    return hashes[chosen[starts].astype(np.int64)].view(np.int64), content.view(np.int64), starts, counts


def _pieces(frames: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts joined to chunks: frame, its row and the offset in that row's text per piece, the ends, the bytes."""
    for frame in frames:
        rows, offsets, parts, size = [], [], [], 0
        for row, text in enumerate(frame["text"]):
            for at in range(0, max(0, len(text or b"") - length + 1), CHUNK):
                part = text[at : at + CHUNK + length - 1]
                if parts and size + len(part) > CHUNK:
                    yield frame, np.array(rows), np.array(offsets), np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)
                    rows, offsets, parts, size = [], [], [], 0
                rows.append(row)
                offsets.append(at)
                parts.append(part)
                size += len(part)
        if parts:
            yield frame, np.array(rows), np.array(offsets), np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """anchor, content, doc, print and place of every string of windows."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, rows, offsets, ends, data in _pieces(frames, length):
            anchor, content, starts, counts = anchored_strings(data, ends, length)
            piece = np.searchsorted(ends, starts, side="right")
            begins = np.concatenate(([0], ends[:-1]))
            place = (starts - begins[piece] + offsets[piece]) << _COUNT_BITS | counts
            key = {c: frame[c].to_numpy()[rows[piece]] for c in _KEY}
            yield pd.DataFrame({"anchor": anchor, "content": content, **key, "place": place})

    return texts.mapInPandas(cut, "anchor long, content long, doc long, print long, place long")


def _texts_of(strings: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``strings`` (anchor, doc, print, place, copies) with the bytes of each."""
    wanted = strings.groupBy(*_KEY).agg(F.collect_list(F.array("anchor", "place", "copies")).alias("wanted"))

    def take(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, print_, text, wanted_ in zip(frame["doc"], frame["print"], frame["text"], frame["wanted"]):
                anchor, place, copies = np.stack(wanted_).T
                parts = [text[p >> _COUNT_BITS : (p >> _COUNT_BITS) + (p & _COUNT) + length - 1] for p in place.tolist()]
                yield pd.DataFrame({"anchor": anchor, "doc": doc, "print": print_, "place": place, "copies": copies, "bytes": parts})

    joined = wanted.join(texts, _KEY).select(*texts.columns, "wanted")
    return joined.mapInPandas(take, "anchor long, doc long, print long, place long, copies long, bytes binary")


def lone_windows(strings: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """The windows of a block that stay: doc, print and place of each run of them.

    ``strings`` holds all different strings of its anchors, each with the first place it stands at and its copies.
    """
    strings = strings.drop_duplicates([*_KEY, "place"])  # a text may stand in several rows
    data = np.frombuffer(b"".join(strings["bytes"]), np.uint8)
    counts = strings["place"].to_numpy() & _COUNT
    begins = np.cumsum(counts + length - 1) - (counts + length - 1)
    string = np.repeat(np.arange(len(strings)), counts)
    within = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[begins[string] + within]
    # Suffix order by the first ``length`` bytes: longer matches make no difference.
    order = np.argsort(suffixes.view(f"V{length}").ravel(), kind="stable")
    matches_last = np.concatenate(([False], (suffixes[order[1:]] == suffixes[order[:-1]]).all(axis=1)))
    runs = np.flatnonzero(~matches_last)
    # Positions follow the corpus: by doc, then by place. Equal positions cannot be.
    ranked = np.lexsort((strings["place"], strings["print"], strings["doc"]))
    document = np.empty(len(strings), np.int64)
    keys = strings[_KEY].to_numpy()[ranked]
    document[ranked] = np.cumsum(np.concatenate(([0], (keys[1:] != keys[:-1]).any(axis=1))))
    position = (document[string] << 40) + (strings["place"].to_numpy()[string] >> _COUNT_BITS) + within
    if keep_first:
        # Within a run of equal windows, all but the least position have a smaller one before or after them.
        least = np.minimum.reduceat(position[order], runs)
        first = np.repeat(least, np.diff(np.concatenate((runs, [len(order)])))) == position[order]
    else:
        alone = np.diff(np.concatenate((runs, [len(order)]))) == 1
        first = np.repeat(alone, np.diff(np.concatenate((runs, [len(order)])))) & (strings["copies"].to_numpy()[string[order]] == 1)
    stays = np.zeros(len(order), bool)
    stays[order[first]] = True
    opens = np.flatnonzero(stays & ~(np.concatenate(([False], stays[:-1])) & (within > 0)))
    closes = np.flatnonzero(stays & ~(np.concatenate((stays[1:], [False])) & np.concatenate((within[1:] > 0, [False]))))
    at = string[opens]
    place = ((strings["place"].to_numpy()[at] >> _COUNT_BITS) + within[opens]) << _COUNT_BITS | (closes - opens + 1)
    return pd.DataFrame({"doc": strings["doc"].to_numpy()[at], "print": strings["print"].to_numpy()[at], "place": place})


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor as blocks of about BLOCK bytes, none of which ends within an anchor."""
    held = None
    for frame in chain(frames, [None]):
        if frame is not None:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if held is None or held.empty:
            continue
        anchors, size = held["anchor"].to_numpy(), held["bytes"].str.len().cumsum().to_numpy()
        ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        start = 0
        while (at := np.searchsorted(size[ends - 1], BLOCK + (size[start - 1] if start else 0))) < len(ends):
            yield held.iloc[start : ends[at]]
            start = ends[at]
        held = held.iloc[start:]
        if frame is None:
            yield held


def _compared(strings: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """:func:`lone_windows` over blocks of whole anchors."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (lone_windows(block, length, keep_first) for block in _blocks(frames))

    together = strings.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInPandas(compare, "doc long, print long, place long")


def _grouped(strings: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with very many strings: equal windows meet by their hash, combined before they travel."""

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                data, starts = np.frombuffer(row.bytes, np.uint8), np.arange(row.place & _COUNT)
                one, two = (RunHashes(data, kind).of(starts, starts + length).view(np.int64) for kind in (0, 1))
                place = ((row.place >> _COUNT_BITS) + starts) << _COUNT_BITS | 1
                yield pd.DataFrame({"one": one, "two": two, "doc": row.doc, "print": row.print, "place": place, "copies": row.copies})

    hashed = strings.mapInPandas(windows, "one long, two long, doc long, print long, place long, copies long")
    equal = hashed.groupBy("one", "two").agg(F.min(F.struct(*_KEY, "place")).alias("at"), F.sum("copies").alias("copies"))
    return equal.filter(F.lit(keep_first) | (F.col("copies") == 1)).select("at.*")


def _without_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The texts without bytes that only windows outside ``stay`` cover."""

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans, kept = [], []
            for text, stay in zip(frame["text"], frame["stay"]):
                places = np.array(stay if stay is not None else [], np.int64)
                windows = max(0, len(text) - length + 1)
                if (places & _COUNT).sum() == windows:
                    spans.append([])
                    kept.append(text)
                    continue
                steps = np.zeros(len(text) + 1, np.int64)
                starts = places >> _COUNT_BITS
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + (places & _COUNT), -1)
                repeated = np.flatnonzero(np.cumsum(steps[:windows]) == 0)
                covered = np.zeros(len(text) + 1, np.int64)
                covered[repeated] += 1
                covered[repeated + length] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                spans.append([{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield frame[["doc", "missing"]].assign(n_bytes=frame["text"].str.len(), removed=spans, kept=kept)

    return texts.mapInPandas(remove, "doc long, missing boolean, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")


def remove_repeated_passages(docs: DataFrame, length: int = 200, keep_first: bool = True, most_in_block: int = 5_000) -> DataFrame:
    """Remove every byte covered by ``length`` equal bytes that also stand earlier in the corpus, or in the same text.

    Without ``keep_first`` the first copy goes as well. The corpus is ordered by doc_id. Per row of ``docs``: doc_id,
    n_bytes, removed (the spans taken out, as byte offsets) and kept (the remaining bytes, which may cut a character).

    Passages are judged on the given texts and never reach over two of them. A NULL text is empty; texts shorter than
    ``length`` stay whole. Rows without a doc_id come first. Rows equal in doc_id and text are copies of one another and
    get the same result. Only doc_id and text are read.

    ``most_in_block`` is the number of different strings of one anchor up to which they are compared in one block; beyond
    it their windows are grouped by hash, with the same result.
    """
    if not 2 <= length <= _COUNT:
        raise ValueError(f"length must be from 2 to {_COUNT}")
    text = F.coalesce("text", F.lit(""))
    missing = F.col("doc_id").isNull()
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(missing, text).cast("long").alias("print"),
        missing.alias("missing"), text.cast("binary").alias("text"),
    )
    strings = _strings(texts.select(*_KEY, "text"), length)
    counted = strings.groupBy("anchor", "content").agg(F.min(F.struct(*_KEY, "place")).alias("at"), F.count("*").alias("copies"))
    different = staged(counted.select("anchor", "at.*", "copies")).filter("anchor is not null")
    shared = staged(different.groupBy("anchor").agg(F.count("*").alias("strings")).filter("strings > 1"))
    # All parts below ask for the same columns of the strings and of the texts, so that Spark shuffles either only once.
    settled = different.join(shared, "anchor", "left")
    stay = settled.filter(F.col("strings").isNull() if keep_first else F.coalesce("strings", "copies") == 1).select(*_KEY, "place")
    for compare, chosen in ((_compared, F.col("strings") <= most_in_block), (_grouped, F.col("strings") > most_in_block)):
        open_ = different.join(shared.filter(chosen), "anchor")
        stay = stay.unionByName(compare(_texts_of(open_, texts, length), length, keep_first))
    per_text = stay.groupBy(*_KEY).agg(F.collect_list("place").alias("stay"))
    result = _without_repeats(texts.join(per_text, _KEY, "left").select(*texts.columns, "stay"), length)
    return result.select(F.when(~F.col("missing"), F.col("doc")).alias("doc_id"), "n_bytes", "removed", "kept")
