"""Token ids against the tokenizers themselves, and the forest against a full search. All texts and vectors are made up."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import projection_forest
from civicflow.llm.token_ids import WordCachingTokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_plain_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, plain = WordCachingTokenizer(path), Tokenizer.from_file(path)
    letters = [chr(i) for i in range(sys.maxunicode) if chr(i).isalpha()]
    texts = [" ".join(f"a{c}. {c}," for c in letters[i : i + 50]) for i in range(0, len(letters), 50)]
    texts += ["a <|endoftext|> b", "a<|endoftext|>b.", "  <|endoftext|>\n\nc", "<s> x </s>", "[SEP] y"]
    for text in texts:
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_and_line_feeds_beside_words_keep_the_plain_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, plain = WordCachingTokenizer(path, max_cached=40), Tokenizer.from_file(path)
    starts = ["été", "ÉTÉ", "İl", "J\u030c", "a1", "'s", "x's", "..."]
    text = " ".join(f"{s}{mark} b\n{s}{mark}" for s in starts for mark in ["", ".", "?!", '".)', "###", "%,a", "'"])
    assert np.frombuffer(own.encode(text), own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_word_is_merged_once_whatever_its_case_and_marks():
    own, merged = WordCachingTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    merge = own._merge
    own._merge = lambda word: merged.append(word) or merge(word)
    own.encode("a überfall Überfall, ÜBERFALL!? überfall###")
    assert len(merged) == len(set(merged)) == 2


def test_grown_trees_find_most_neighbours_despite_repeated_rows(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(40, 12))[random.integers(0, 40, 4000)] + 0.4 * random.normal(size=(4000, 12))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got: dict = {}
    for r in projection_forest.nearest_vectors(rows.union(rows).union(rows)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(got) == 40 and all(len(found) == 10 for found in got.values())
    hits = 0
    for query, found in got.items():
        away = np.square(vectors.astype(float) - vectors[query]).sum(axis=1)
        away[query] = np.inf
        hits += len(found & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 400
