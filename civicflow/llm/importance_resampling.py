"""Draw the documents that read most like a target text, by importance resampling.

A document's features are its runs of words, hashed into buckets. A bucket's gain says how much more common it is in the
target than in the corpus, and a document weighs the mean gain of its features. Adding Gumbel noise to the weights and
taking the highest scores draws without replacement in proportion to the exponentials of the weights.

The gains are an array of one number per bucket, so scoring needs no join. The cutoff among the scores is found without
sorting them all: a quantile sketch brackets it, exact counts outside the bracket prove that it lies within or widen it,
and only the scores in the bracket are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.numbering import numbered
from civicflow.sources.staging import staged

# Letters a to z, digits and everything outside ASCII make words; capitals A to Z are read as small letters.
_READ_AS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or b >= 0x61 and b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
# Accuracy of the quantile sketch: its ranks are off by at most one in so many.
SKETCH = 10_000
_MAX_KNOWN = 200_000


class FeatureBuckets(dict):
    """The bucket of each feature, computed once while it is remembered."""

    def __init__(self, n_buckets: int, longest: int):
        super().__init__()
        self._n_buckets, self._longest = n_buckets, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _MAX_KNOWN:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self._n_buckets
        return bucket

    def of(self, text: bytes | None) -> np.ndarray:
        """The buckets of all features of a text, repeats included."""
        words = (text or b"").translate(_READ_AS).split()
        features = words + [b" ".join(words[i : i + n]) for n in range(2, self._longest + 1) for i in range(len(words) - n + 1)]
        return np.fromiter((self[f] for f in features), np.int64, len(features))


def bucket_counts(texts: DataFrame, n_buckets: int, longest: int) -> DataFrame:
    """bucket and n: how often features of the column ``text`` fall into each bucket that any falls into."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, total = FeatureBuckets(n_buckets, longest), np.zeros(n_buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(buckets.of(text), minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, n_buckets: int, longest: int) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    counts = np.zeros((2, n_buckets))
    for side, texts in enumerate((corpus, target)):
        # At most one row per bucket.
        for row in bucket_counts(texts, n_buckets, longest).collect():
            counts[side, row.bucket] = row.n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + n_buckets) / ((s + 1) * (all_t + n_buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_features, n_words and weight of every document: the mean gain of its features, rounded down."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = FeatureBuckets(len(gains), longest)
        for frame in frames:
            found = [buckets.of(text) for text in frame["text"]]
            sizes = [len(f) for f in found]
            # A text of w words has w + (w - 1) + ... features.
            words = [len((text or b"").translate(_READ_AS).split()) for text in frame["text"]] if longest > 1 else sizes
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield frame[["id", "missing"]].assign(n_features=sizes, n_words=words, weight=weights)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("missing"), F.col("text").cast("binary").alias("text"))
    weighed = rows.mapInPandas(score, "id long, missing boolean, n_features long, n_words long, weight long")
    return weighed.select(F.when(~F.col("missing"), F.col("id")).alias("doc_id"), "n_features", "n_words", "weight")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandfold Gumbel noise of a document, rounded down; the same in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def cutoff(scores: DataFrame, wanted: int, total: int, margin: float = 2 / SKETCH) -> tuple[int, int]:
    """Score and doc_id of the ``wanted``-th of ``total`` rows (doc_id, score), highest scores first, then smallest ids."""
    while True:
        ends = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = scores.agg(F.percentile_approx("score", ends, SKETCH)).first()[0]
        if ends[1] == 1.0:  # the sketch need not hold the highest score
            high = scores.agg(F.max("score")).first()[0]
        if ends[0] == 0.0:
            low = scores.agg(F.min("score")).first()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 4
    bracket = numbered(scores.filter(F.col("score").between(low, high)), F.desc("score"), "doc_id", name="place")
    last = bracket.filter(F.col("place") == wanted - above - 1).first()
    return last["score"], last["doc_id"]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, n_buckets: int = 10_000, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those that read like ``target``.

    ``longest`` is the most words in a feature. Per row of ``docs``: doc_id, n_features, weight, score and rank, which is
    1 for the highest score and NULL for documents not drawn; equal scores rank by doc_id.

    A NULL text has no words and weighs 0. Rows without a doc_id have no score and are never drawn. Rows that repeat a
    doc_id are drawn as documents of their own. An empty target or corpus gives gains that say nothing. Of ``docs`` only
    doc_id and text are read, of ``target`` only text.
    """
    gains = bucket_gains(docs, target, n_buckets, longest)
    scored = staged(weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)))
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    total = scored.filter(fit).count()
    wanted = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = cutoff(scored.filter(fit).select("doc_id", "score"), wanted, total)
    drawn = fit & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= doc_id))
    ranked = numbered(scored.filter(drawn).select(*columns), F.desc("score"), "doc_id", name="rank")
    rest = scored.filter(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.withColumn("rank", F.col("rank") + 1).unionByName(rest)
