"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A sequence of three letters is bound by multiplying the vectors,
each shifted by its place, so that order matters. A document is the bundle (sum) of its sequences, a language the
bundle of its documents, and a text gets the language whose profile points most nearly in its direction.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
# Profiles travel to every task; more distinct labels than this means that the column holds no language codes.
MAX_LANGUAGES = 4096
UNKNOWN = "und"
_DOCS_AT_ONCE = 256


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=65_536)
def _letter_vector(code: int) -> np.ndarray:
    return (np.random.default_rng(code).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)


def _sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of three letters (a gap between words counts as one) and how often each stands."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 0)
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


def _bind(sequences: np.ndarray) -> np.ndarray:
    """The vector of each sequence."""
    out = np.ones((len(sequences), DIMENSIONS), np.int8)
    for shift in range(3):
        codes, at = np.unique((sequences >> (21 * shift)) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c)), shift) for c in codes])[at]
    return out


def document_vectors(texts: list[str | None]) -> np.ndarray:
    """A unit vector per text; zeros where a text has no letters. Texts are read whole."""
    found = [_sequences(t) for t in texts]
    every, at = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(s) for s, _ in found])
    counts = np.concatenate([c for _, c in found]).astype(np.float32)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(every), 4096):
        some = (at >= start) & (at < start + 4096)
        table = np.zeros((len(texts), min(4096, len(every) - start)), np.float32)
        table[rows[some], at[some] - start] = counts[some]
        out += table @ _bind(every[start : start + 4096]).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _in_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), _DOCS_AT_ONCE):
            yield frame.iloc[start : start + _DOCS_AT_ONCE]


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The unit profile of every language in ``labelled`` (text, lang), learned from all its rows.

    Each task bundles its own documents; only one sum per task, language and dimension is shuffled.
    """

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for part in _in_parts(frames):
            vectors = document_vectors(part["text"].tolist())
            langs = part["lang"].to_numpy()
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    bundles = labelled.filter(F.col("lang").isNotNull()).select("text", "lang").mapInPandas(bundle, "lang string, vector array<double>")
    summed = bundles.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    profiles = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v")).select("lang", "v.x")
    rows = profiles.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} distinct languages")
    found = {r["lang"]: np.array(r["x"], np.float32) for r in rows}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score (cosine with the profile, from 0 to 1).

    Profiles come from the labelled documents that are not held out; a prediction sees the text alone. A text
    that is NULL or has no letters is ``und`` with score 0, as is every text if nothing could be learned. Ties go
    to the first language by name. Repeated rows are each predicted; other columns are not read.
    """
    rows = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    profiles = language_profiles(rows.filter(~F.col("held_out")))
    names = np.array([*profiles, UNKNOWN], dtype=object)
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS, np.float32)])

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _in_parts(frames):
            vectors = document_vectors(part["text"].tolist())
            near = vectors @ matrix.T
            near[:, -1] = -2  # the unknown language is never the nearest
            best = np.where(vectors.any(axis=1), near.argmax(axis=1), len(names) - 1)
            score = near[np.arange(len(part)), best].clip(0, 1).astype(float)
            yield pd.DataFrame({"doc_id": part["doc_id"], "held_out": part["held_out"], "lang_pred": names[best], "score": score})

    return rows.select("doc_id", "held_out", "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double"
    )
