"""Near-duplicate documents by MinHash, checked with odd sketches and confirmed on the full sets.

A document is its set of five-word shingles. Equal sets are merged first. MinHash samples, taken four at a time, put
similar documents into common buckets. All samples are also folded into a bitmap of parities: the more samples two
documents share, the fewer bits differ, so a count of differing bits tells most false pairs without their texts.

A bucket may hold a large part of the corpus, so its pairs are not written out. In each round a bucket's members meet
one of them, and every document is confirmed against the most similar it met. Documents that are connected by then need
no further comparison. What is left gets longer sketches and goes through a last pass over all pairs of a bucket not yet
connected, each pair in the first bucket that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.shingles import mix, powers, shared, shingle_set
from civicflow.sources.staging import staged

SAMPLES = 256
ROWS = 4
# 32 bands of four miss a pair of similarity 0.75 about five times in a million.
BANDS = 32
# Sketches of the last pass tell pairs just below the limit from those above it.
LONG_SAMPLES = 1024
_BITS_PER_SAMPLE = 4
_random = np.random.default_rng(5)
_TIMES = _random.integers(0, 1 << 31, LONG_SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, LONG_SAMPLES, np.uint32)


def minhash(hashes: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The smallest value of a shingle set under each of the hash functions."""
    low = np.full(samples, 0xFFFFFFFF, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        x = values[start : start + 2048] * _TIMES[:samples, None] + _PLUS[:samples, None]
        x ^= x >> np.uint32(15)
        np.minimum(low, (x * np.uint32(0x2C1B3C6D)).min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bits that an odd number of samples (each with its place) fall on, as 64-bit integers."""
    n, bits = len(samples), len(samples) * _BITS_PER_SAMPLE
    keys = mix(samples.astype(np.uint64) * np.uint64(n) + np.arange(n, dtype=np.uint64))
    parity = (np.bincount((keys >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64)


def most_differing_bits(similarity: float, samples: int = SAMPLES, deviations: float = 5.0) -> int:
    """The bits by which two sketches of sets at least so similar may differ, short of rare chance."""
    bits = samples * _BITS_PER_SAMPLE
    differing = 1 - similarity + deviations * np.sqrt(similarity * (1 - similarity) / samples)
    # Samples that fall on a common bit add some chance of their own.
    return int(np.ceil(bits * (1 - np.exp(-4 * samples * min(1.0, differing) / bits)) / 2 + np.sqrt(bits) / 4))


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, set size, a 128-bit fingerprint of the set, bucket keys and sketch."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                hashes = shingle_set(text)
                samples = minhash(hashes)
                bands = mix((samples[: ROWS * BANDS].reshape(BANDS, ROWS) * powers(ROWS)).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * powers(3)[2])
                prints = np.array([hashes.sum(dtype=np.uint64), mix(hashes + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(hashes), *prints.tolist(), bands.view(np.int64), odd_sketch(samples)))
            out = pd.DataFrame(rows, columns=["n_shingles", "print_a", "print_b", "bands", "sketch"], index=frame.index)
            yield out.assign(doc_id=frame["doc_id"]) if len(out) else out.reindex(columns=[*out.columns, "doc_id"])

    kind = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch array<long>"
    names = [f.split()[0] for f in kind.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(lambda frames: (f[names] for f in sign(frames)), kind)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; the texts travel, not the sets."""

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known: dict[int, np.ndarray] = {}
            keep = []
            for a, b, text_a, text_b in zip(frame["a"], frame["b"], frame["text_a"], frame["text_b"]):
                one = known[a] if a in known else known.setdefault(a, shingle_set(text_a))
                two = known[b] if b in known else known.setdefault(b, shingle_set(text_b))
                both = shared(one, two)
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield frame.loc[keep, ["a", "b"]]

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a long, b long")


def _long_sketches(texts: DataFrame) -> DataFrame:
    """doc_id and a sketch of LONG_SAMPLES samples."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [odd_sketch(minhash(shingle_set(text), LONG_SAMPLES)) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "long_sketch": found})

    return texts.select("doc_id", "text").mapInPandas(sketch, "doc_id long, long_sketch array<long>")


def _differing(one: str, two: str) -> Column:
    """How many bits two sketches differ in."""
    words = range(SAMPLES * _BITS_PER_SAMPLE // 64)
    return sum((F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(two, F.lit(i)))) for i in words), F.lit(0))


def _long_differing(one: str, two: str) -> Column:
    """The same for long sketches, whose many terms would make compiled code too large."""
    return F.aggregate(F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda done, n: done + n)


def _links(members: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int, rounds: int) -> DataFrame:
    """Enough confirmed links between bucket members to connect all that are connected."""
    most = most_differing_bits(percent / 100)
    links, labels = None, None

    def grouped() -> DataFrame:
        """Buckets whose members are not all connected yet."""
        if labels is None:
            return members.withColumn("group", F.col("doc_id"))
        with_group = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        with_group = with_group.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
        open_ = with_group.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x != y")
        return with_group.join(open_.select("bucket"), "bucket", "left_semi")

    for turn in range(rounds):
        left = staged(grouped())
        # Another member stands for the bucket each time, and different buckets choose different ones.
        order = F.xxhash64(F.lit(turn), "bucket", "doc_id")
        hubs = left.groupBy("bucket").agg(F.min(F.struct(order, "doc_id", "group")).alias("hub")).select(
            "bucket", F.col("hub.doc_id").alias("hub"), F.col("hub.group").alias("hub_group")
        )
        met = left.join(hubs, "bucket").filter(F.col("group") != F.col("hub_group")).select("doc_id", "hub").distinct()
        met = met.join(sketches.select("doc_id", "sketch"), "doc_id").join(sketches.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("other")), "hub")
        met = met.select("doc_id", "hub", _differing("sketch", "other").alias("bits")).filter(F.col("bits") <= most)
        nearest = met.groupBy(F.col("doc_id").alias("a")).agg(F.min(F.struct("bits", "hub"))["hub"].alias("b"))
        found = staged(_confirmed(staged(nearest), texts, percent))
        links = found if links is None else links.unionByName(found)
        labels = components(links)

    left = staged(grouped())
    # The group with most members of a bucket need not be compared within itself.
    sizes = left.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "group"))["group"].alias("main"))
    open_texts = texts.join(left.select("doc_id").distinct(), "doc_id", "left_semi")
    known = staged(_long_sketches(open_texts).join(sketches, "doc_id"))
    side = left.join(main, "bucket").join(known, "doc_id")
    side = side.withColumn("before", F.slice("bands", F.lit(1), F.array_position("bands", F.col("bucket")).cast("int") - 1))
    fields = ["doc_id", "group", "before", "sketch", "long_sketch"]
    small = side.filter("group != main").select("bucket", *[F.col(f).alias(f"{f}_a") for f in fields])
    every = side.select("bucket", "main", *[F.col(f).alias(f"{f}_b") for f in fields])
    # All buckets that two documents of different groups share are open, so the first of them is among these.
    apart = (F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("main")) | (F.col("doc_id_a") < F.col("doc_id_b")))
    alike = _differing("sketch_a", "sketch_b") <= most
    alike &= ~F.arrays_overlap("before_a", "before_b")
    alike &= _long_differing("long_sketch_a", "long_sketch_b") <= most_differing_bits(percent / 100, LONG_SAMPLES)
    pairs = small.join(every, (small["bucket"] == every["bucket"]) & apart & alike).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    return links.unionByName(staged(_confirmed(staged(pairs), texts, percent)))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, rounds: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets share at least ``percent`` of their union. component_id is the smallest
    doc_id reachable over links, kept tells whether that is the document itself. A NULL text or one without words is
    linked with nothing. Rows that repeat a doc_id share its links. A row without a doc_id is kept and has no
    component. Only doc_id and text are read.
    """
    signed = staged(signatures(docs))
    print_ = ["print_a", "print_b", "n_shingles"]
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = staged(filled.groupBy(*print_).agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select(*print_, "first.*"))
    placed = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared_ = placed.groupBy("bucket").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).filter("x != y")
    members = staged(placed.join(shared_.select("bucket"), "bucket", "left_semi"))
    sketches = staged(classes.select("doc_id", "bands", "sketch").join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    texts = staged(docs.select("doc_id", "text").join(sketches.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    labels = components(_links(members, sketches, texts, percent, rounds))
    roots = classes.select(*print_, F.col("doc_id").alias("node")).join(labels, "node", "left")
    roots = roots.select(*print_, F.coalesce("component", "node").alias("component"))
    named = signed.select("doc_id", *print_).join(roots, print_, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
