"""Intermediate tables kept in the folder that every executor shares."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Whether Spark deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where the tables lie that this process has written.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a local session that names none gets a temporary folder.

    On a cluster the setting is required, since executors cannot see each other's local folders.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = "file://" + tempfile.mkdtemp(prefix="checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back. Zstandard keeps texts a third smaller than Snappy.

    This cuts the lineage: later jobs, retries included, read the files instead of computing ``df`` again. What the
    write had shuffled is of no more use then, so Spark frees that disk at once instead of when memory runs low.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Free the disk of tables that :func:`staged` returned. Nothing built from them may still be waiting to run."""
    for table in tables:
        table.sparkSession.createDataFrame([], "none int").write.mode("overwrite").parquet(_written.pop(table))
