"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of the landed tables. All but the
last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import line_dedup, near_duplicates, perplexity, queries, sequence_packing, source_mixing
from civicflow.sources.staging import staged


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judged`` does not keep; rows without a doc_id stay."""
    gone = judged.filter("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones."""
    return _without(docs, perplexity.judge_by_perplexity(docs, queries.trusted_documents(spark, folder)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that stand earlier in the corpus, and documents left without a word; ``n_chars`` follows the text."""
    shorter = line_dedup.without_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; rows without a doc_id stand once."""
    copies = source_mixing.mix_sources(docs.filter("doc_id is not null")).groupBy(F.col("doc_id").alias("__of")).agg(F.max("copies").alias("__copies"))
    times = F.sequence(F.lit(1), F.coalesce("__copies", F.lit(1)))
    mixed = docs.join(copies, docs["doc_id"] == copies["__of"], "left").filter("__copies is null or __copies > 0")
    return mixed.withColumn("__copy", F.explode(times)).select(*[f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return sequence_packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the landed documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
