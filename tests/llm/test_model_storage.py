"""How the quality model uses the disk, and what it tells. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd

from civicflow.llm import perplexity
from civicflow.sources import staging


def _size(folder: str) -> int:
    """Bytes of Parquet in a folder."""
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_discarded_tables_free_their_disk(spark):
    table, other = staging.staged(spark.range(100_000)), staging.staged(spark.range(5))
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    before = _size(folder)
    staging.discard(table)
    assert _size(folder) < before / 100 and other.count() == 5


def test_a_text_sends_few_bytes_a_word():
    texts = pd.Series([" ".join(f"w{i}" for i in range(1000)), None, "one"])
    sent = list(perplexity._asked(texts, np.arange(3), 12))
    assert sum(len(part["keys"]) for part in sent) <= 15 * (1001 + len(texts))
    assert np.frombuffer(sent[0]["ids"], np.int64).tolist() == [0, 1, 2]


def test_equal_and_empty_rows_have_their_own_results(spark):
    words = "river stone carries light over the old bridge where people gather".split()
    rows = [(i, " ".join(random.Random(i).choices(words, k=50)), "en") for i in range(40)]
    rows += [rows[3], rows[3], (3, "another text", None), (None, "river stone", "en"), (None, None, None), (50, " ", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = perplexity.judge_by_perplexity(docs, docs.select("doc_id").filter("doc_id < 30")).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == sorted((str(i), len(t or "")) for i, t, _ in rows)
    same = {r.perplexity for r in got if r.doc_id == 3 and r.n_chars == len(rows[3][1])}
    assert len(same) == 1 and same.pop() > 1
