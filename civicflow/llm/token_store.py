"""Writing a corpus as token ids, and reading documents back.

A store is a folder with two Parquet tables. ``segments`` holds the ids of some thousand documents a row, one after
the other in 16 or 32 bits each, with the documents' ids and ends in Elias-Fano form. ``shards`` says how many tokens
come before each shard. Documents stand in ascending order throughout, and Parquet lets any Spark file system hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm import elias_fano
from civicflow.llm.token_ids import tokenizer_at

_SEGMENT = "shard int, segment int, n_tokens long, width int, doc_ids binary, ends binary, ids binary"
# A segment is closed once it has this many bytes of ids; one document is never split.
SEGMENT_BYTES = 4 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text (NULL: empty), add ``end_id`` to each, and write the store at ``path``.

    Rows that repeat a doc_id stand next to each other. Rows without a doc_id come first, in segments whose
    ``doc_ids`` is NULL. No documents make an empty store. Only doc_id and text are read.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, shard = tokenizer_at(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], tokenizer.dtype).tobytes()
        width, number, names, parts, size = tokenizer.dtype.itemsize, 0, [], [], 0

        def segment() -> pd.DataFrame:
            ends = np.cumsum([len(p) // width for p in parts])
            named = None if names[0] is None else elias_fano.encode(np.array(names, np.int64))
            row = (shard, number, int(ends[-1]), width, named, elias_fano.encode(ends), b"".join(parts))
            return pd.DataFrame([row], columns=["shard", "segment", "n_tokens", "width", "doc_ids", "ends", "ids"])

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                doc_id = None if doc_id is pd.NA else int(doc_id)
                if parts and (size >= SEGMENT_BYTES or (names[0] is None) != (doc_id is None)):
                    yield segment()
                    number, names, parts, size = number + 1, [], [], 0
                names.append(doc_id)
                parts.append((tokenizer.encode(text) if text else b"") + end)
                size += len(parts[-1])
        if parts:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, _SEGMENT).write.parquet(f"{path}/segments")
    spark = docs.sparkSession
    segments = spark.read.schema(_SEGMENT).parquet(f"{path}/segments")
    # One row per shard, so ordering them in one task stays cheap.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")).write.parquet(f"{path}/shards")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The store's segments with the number of tokens before each."""
    segments = spark.read.schema(_SEGMENT).parquet(f"{path}/segments")
    before = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema("shard int, shard_start long").parquet(f"{path}/shards")
    starts = segments.select("shard", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("at"))
    starts = starts.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.col("at")).alias("start"))
    return segments.join(starts, ["shard", "segment"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (tokens before it), and its ids as an array."""
    return _documents(spark, path, lambda ids: ids.astype(np.int64).tolist(), "ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit little-endian integers."""
    return _documents(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")


def _documents(spark: SparkSession, path: str, show, field: str) -> DataFrame:
    name = field.split()[0]

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ends = elias_fano.EliasFano(row.ends).values()
                ids = np.frombuffer(row.ids, f"<u{row.width}")
                starts = np.concatenate(([0], ends[:-1]))
                names = [None] * len(ends) if row.doc_ids is None else elias_fano.EliasFano(row.doc_ids).values()
                yield pd.DataFrame({
                    "doc_id": pd.array(names, "Int64"), "start": row.start + starts, "n_tokens": ends - starts,
                    name: [show(x) for x in np.split(ids, ends[:-1])],
                })

    return _segments(spark, path).select("start", "width", "doc_ids", "ends", "ids").mapInPandas(
        decode, f"doc_id long, start long, n_tokens long, {field}"
    )
