"""Corpus jobs over the landed tables: each takes the session and their folder, and reads whole tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import host_reputation, host_rules, importance_resampling, language_vectors, line_dedup, near_duplicates
from civicflow.llm import perplexity, projection_forest, repeated_passages, sequence_packing, source_mixing, token_store
from civicflow.sources.staging import shared_folder

# Folder of the public tokenizers' files.
TOKENIZERS = "TOKENIZER_DIR"
END_OF_TEXT = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ[TOKENIZERS], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language_vectors.predict_languages(_table(spark, folder, "documents"))


def documents_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures of every document and whether it and its host pass."""
    return host_rules.judge_by_host(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by curated rules and host reputation."""
    return host_reputation.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and report each as read back from the files."""
    path = f"{shared_folder(spark)}/tokens-{uuid4().hex}"
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return token_store.token_digests(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return sequence_packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def documents_by_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of every document under a model of trusted ones, and whether to keep it."""
    return perplexity.judge_by_perplexity(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return projection_forest.nearest_vectors(_table(spark, folder, "embeddings"))


def passages_told_apart(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any 200 bytes that stand elsewhere too."""
    found = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), length=200, keep_first=False)
    left = F.length("kept").cast("long")
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - left).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
