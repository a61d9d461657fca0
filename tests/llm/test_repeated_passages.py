"""Repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from civicflow.llm import repeated_passages

SCHEMA = "doc_id long, text string, place string, copies int, stay string"


def brute_force(texts: list[tuple], length: int, keep_first: bool) -> dict:
    """Per doc_id: removed spans and remaining bytes, from a table of every window."""
    ordered = sorted(((i is not None, i or 0), (t or "").encode(), i) for i, t in texts)
    found: dict = {}
    for at, (_, text, _) in enumerate(ordered):
        for start in range(len(text) - length + 1):
            found.setdefault(text[start : start + length], []).append((at, start))
    gone = [[False] * len(text) for _, text, _ in ordered]
    for places in found.values():
        if len(places) > 1:
            for at, start in places[1 if keep_first else 0 :]:
                gone[at][start : start + length] = [True] * length
    return {i: (len(text), sum(flags), bytes(b for b, f in zip(text, flags) if not f)) for (_, text, i), flags in zip(ordered, gone)}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choices("abcdefgh é", k=n))
    shared = [letters(n) for n in (24, 25, 40, 90)]
    rows = []
    for i in range(60):
        text = letters(pick.randint(0, 60)) + pick.choice(shared) + letters(pick.randint(0, 30)) + pick.choice(shared)
        at = pick.randrange(len(text))
        rows.append((i, text if i % 3 else text[:at] + "X" + text[at + 1 :]))
    rows += [(100, None), (101, ""), (102, "short"), (103, "z" * 200), (104, "ab" * 70), (None, shared[3]), (105, letters(3000)), (106, rows[5][1])]
    return rows


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_in_block", [1, 5_000])
def test_passages_equal_brute_force(spark, texts, monkeypatch, keep_first, most_in_block):
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, 24, keep_first, most_in_block).collect()}
    expected = brute_force(texts, 24, keep_first)
    assert {i: (r.n_bytes, sum(s.stop - s.start for s in r.removed), bytes(r.kept)) for i, r in got.items()} == expected
    for r in got.values():
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_long_texts_are_cut_without_losing_windows():
    """A text of several pieces gives every window once, and a block never splits an anchor."""
    import numpy as np
    import pandas as pd

    pick = np.random.default_rng(5)
    text = pick.integers(97, 101, 3 * repeated_passages.CHUNK + 77, np.uint8).tobytes()
    windows = 0
    for _, _, _, ends, data in repeated_passages._pieces(iter([pd.DataFrame({"text": [text, b"tiny", text[:500]]})]), 200):
        windows += repeated_passages.anchored_strings(data, ends, 200)[3].sum()
    assert windows == len(text) - 199 + 301


def test_repeated_rows_share_a_result_and_no_rows_give_none(spark):
    rows = [(1, "abcdefghij" * 3, "x", 1, None)] * 2 + [(1, "other text of the same id", "x", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = repeated_passages.remove_repeated_passages(docs, 20, keep_first=False).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b"", b"other text of the same id"]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
