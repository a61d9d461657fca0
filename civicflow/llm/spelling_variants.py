"""Group spelling variants: words that differ by one letter, with the rarer one traced to the more common.

Near words are found through pivotal grams. A word's bigrams are put in one order for the whole vocabulary, rarest first.
Its prefix is the first few of them; among these, dynamic programming picks two that do not overlap and are rarest
together: the pivots. One edit can spoil only one of the two. Of two near words, the one whose prefix ends earlier in the
order therefore has a pivot that stands in the other's prefix, so looking up all pivots among all prefixes finds every
near pair.

The edit lies before the shared bigram or after it. The bigram is then equally far from the words' ends or from their
starts, and all letters on that side agree, so both are part of the key. What is found is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.chains import resolve_roots
from civicflow.sources.staging import staged

# With bigrams and one edit: as many disjoint pivots as edits and one more, out of twice the edits and one more.
_PIVOTS = 2
_PREFIX = 3
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """doc_id and word: every run of at least ``shortest`` Latin letters of every text; capitals A to Z become small."""
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def pivots(grams: list[tuple[int, int]], wanted: int = _PIVOTS) -> list[int]:
    """Places of ``wanted`` bigrams that do not overlap and are rarest together, out of (place, frequency) pairs."""
    best: list = [(0, [])] + [None] * wanted  # by number of bigrams: least sum of frequencies, and their places
    before: list = []  # (place, best up to there)
    for place, frequency in sorted(grams):
        apart = next((b for p, b in reversed(before) if p <= place - 2), [(0, [])] + [None] * wanted)
        taken = [None] + [b and (b[0] + frequency, [*b[1], place]) for b in apart[:-1]]
        best = [min((b for b in both if b), default=None) for both in zip(best, taken)]
        before.append((place, best))
    return best[wanted][1]


def _keys(words: DataFrame) -> DataFrame:
    """word, key and pivot: what each bigram of a word's prefix is found by, and whether it is a pivot."""
    place = F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("place")
    grams = words.select("word", place).withColumn("gram", F.col("word").substr(F.col("place"), F.lit(2)))
    frequencies = grams.groupBy("gram").agg(F.count("*").alias("frequency"))
    ordered = grams.join(frequencies, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("frequency", "gram", "place"))).alias("grams"))
    # The prefix ends with a whole bigram, however often the word has it.
    last = F.col("grams")[_PREFIX - 1]
    prefix = F.filter("grams", lambda g: F.struct(g["frequency"], g["gram"]) <= F.struct(last["frequency"], last["gram"]))
    prefixes = ordered.select("word", F.transform(prefix, lambda g: F.array(g["place"].cast("long"), g["frequency"])).alias("prefix"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word, prefix_ in zip(frame["word"], frame["prefix"]):
                grams_ = [(int(p), int(f)) for p, f in prefix_]
                chosen = pivots(grams_)
                for place_, _ in grams_:
                    rows.append((word, "<" + word[: place_ + 1], place_ in chosen))
                    rows.append((word, word[place_ - 1 :] + ">", place_ in chosen))
            yield pd.DataFrame(rows, columns=["word", "key", "pivot"])

    return prefixes.mapInPandas(choose, "word string, key string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """word and other: all pairs of different ``words`` one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has each word once; words of fewer than four letters have no two separate pivots and are left out.
    """
    keys = staged(_keys(words.filter(F.length("word") > _PREFIX)))
    size = F.length("word")
    # Near words differ by at most one in length.
    sizes = F.explode(F.array(size - 1, size, size + 1)).alias("size")
    looked_up = keys.filter("pivot").select("key", "word", sizes).join(keys.select("key", F.col("word").alias("other"), size.alias("size")), ["key", "size"])
    near = looked_up.filter((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "other")
    return near.unionByName(near.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def group_variants(occurrences: DataFrame, shortest: int = 6, rarest: int = 5, times: int = 5) -> DataFrame:
    """Trace each word of ``occurrences`` (column word, one row per time it was written) to its usual spelling.

    Words count from ``shortest`` letters (four at least) and ``rarest`` occurrences on. A word's form is the most common
    word near it, if it occurs at least ``times`` as often; among equals the first in code-point order. Returns per word:
    word, form or NULL, root (where following the forms ends; the word itself if it has none), n, n_near (how many words
    are near it) and form_n. NULL words do not count, and other columns are not read.
    """
    if shortest <= _PREFIX:
        raise ValueError(f"shortest must be more than {_PREFIX}")
    counted = occurrences.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = staged(counted.filter(F.col("n") >= rarest))
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    formed = staged(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    ))
    # A form occurs more often than its word, so that no chain runs in a circle.
    roots = resolve_roots(formed.filter("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    roots = roots.select(F.col("node").alias("word"), "root")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
