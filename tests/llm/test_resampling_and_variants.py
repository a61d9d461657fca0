"""Importance resampling and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicflow.llm import importance_resampling, spelling_variants

SCHEMA = "doc_id long, text string, score string, rank int, weight string"
WORDS = "river stone carries light over the old bridge where people gather each morning Été 42".split()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(WORDS, k=pick.randint(1, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "@@ ,, !!"), (403, "The-OLD river;bridge " * 3000), (404, rows[3][1]), (None, "river " * 50)]
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, texts, longest):
    target = ["the old river", "Stone bridge, the light", None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in side for b in features(text)[1]) for side in ([x for _, x in texts], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    expected, fit = {}, []
    for doc_id, text in texts:
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= 20:
                fit.append((-score, doc_id))
        expected[doc_id] = [len(found), weight, score, None]
    for rank, (_, doc_id) in enumerate(sorted(fit)[: 30 * len(fit) // 100], 1):
        expected[doc_id][3] = rank
    docs = spark.createDataFrame([(i, x, "x", 1, None) for i, x in texts], SCHEMA).repartition(3)
    got = importance_resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), 30, 20, 50, longest, 7)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected


@pytest.mark.parametrize("wanted", [1, 250, 999, 1000])
def test_a_bad_bracket_is_widened(spark, monkeypatch, wanted):
    monkeypatch.setattr(importance_resampling, "SKETCH", 2)  # so coarse that its quantiles are far off
    scores = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).alias("score"))
    ordered = sorted((-(i % 7), i) for i in range(1000))
    score, doc_id = importance_resampling.cutoff(scores, wanted, 1000)
    assert (-score, doc_id) == ordered[wanted - 1]


def test_resampling_without_documents_or_target(spark, texts):
    docs = spark.createDataFrame([(i, x, "x", 1, None) for i, x in texts], SCHEMA)
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0
    got = importance_resampling.resample(docs, docs.limit(0)).collect()
    fit = [r for r in got if r.n_features >= 20 and r.doc_id is not None]
    assert len(got) == len(texts) and sum(r.rank is not None for r in got) == len(fit) // 10 > 0


def is_near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``."""
    cut = lambda w: {(i, w[:i] + w[i + 1 :]) for i in range(len(w))}
    if len(a) == len(b):
        return a != b and bool(cut(a) & cut(b))
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and short in {w for _, w in cut(long_)}


def test_variants_equal_brute_force(spark):
    pick, counts = random.Random(9), Counter()
    for _ in range(120):
        word = "".join(pick.choices("abcé", k=pick.randint(4, 9)))
        for _ in range(5):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "b", word[at] + "c", "aa"]) + word[at + 1 :]
            counts[word] += pick.choice([1, 2, 3, 10, 60, 400])
    counts["aaaaaaaa"], counts["aaaaaaa"], counts["abc"] = 7, 90, 50
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = {w: [o for o in words if is_near(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) if o else None for w, o in near.items()}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame([*counts.items(), (None, 40)], "word string, n int")
    occurrences = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("form"))
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(occurrences, 4, 2).collect()}
    assert len(words) > 300
    assert got == {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_pivots_are_the_rarest_pair_apart():
    pick = random.Random(1)
    for _ in range(200):
        grams = [(p, pick.randint(1, 9)) for p in pick.sample(range(9), pick.randint(3, 5))]
        frequency = dict(grams)
        least = min(frequency[a] + frequency[b] for a, b in itertools.combinations(frequency, 2) if abs(a - b) > 1)
        a, b = spelling_variants.pivots(grams)
        assert abs(a - b) > 1 and frequency[a] + frequency[b] == least


def test_words_of_odd_texts(spark):
    rows = [(1, "Straße STRASSE-Übermut, Éclairs12Lantern tiny", "x", 1, None), (2, None, None, None, None), (None, "harbour", None, None, None)]
    got = spelling_variants.words_of(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.word for r in got) == sorted(["straße", "strasse", "Übermut", "Éclairs", "lantern", "harbour"])
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0
