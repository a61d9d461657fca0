"""The tables that jobs write: files in a folder, and names for them in the catalog.

A :class:`TableStore` has one folder and one catalog database per landed folder. Replacing a table writes new files beside
the old ones and then points the table's name at them, so that a write which fails half-way leaves the old rows readable.

A :class:`KeyedTable` keeps one row per key and is never replaced as a whole. Its rows lie in buckets, each a partition
folder; publishing rewrites only the buckets that have updates, by Spark's dynamic partition overwrite.

Names live as long as the session's catalog: for good with a metastore, else until the session ends. Nothing here deletes
the files of replaced tables; expire them when no reader needs them any more.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators.serving import merge_keyed
from civicflow.sources.landed import is_database
from civicflow.sources.staging import staged

# Session setting naming the folder that holds this library's tables.
TABLES_DIR_SETTING = "spark.civicflow.tablesDir"


def default_root(spark: SparkSession) -> str:
    """The tables folder: the session setting if present, else a folder in the warehouse.

    The warehouse is where Spark keeps tables, so executors reach it, be it a file system of its own or a mounted path.
    """
    root = spark.conf.get(TABLES_DIR_SETTING, None)
    return root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/civicflow"


def store_for(spark: SparkSession, landed: str, root: str | None = None) -> TableStore:
    """A store dedicated to one landed folder or database, so outputs of different inputs never mix."""
    absolute = landed if "://" in landed or is_database(spark, landed) else os.path.abspath(landed)
    tag = os.path.basename(absolute.rstrip("/")) or "input"
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return TableStore(spark, f"{(root or default_root(spark)).rstrip('/')}/{tag}-{digest}")


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table of format ``fmt``."""
    try:
        # Resolving the relation lists the path and fails when nothing is there.
        return len(spark.read.format(fmt).load(path).schema) >= 0
    except AnalysisException:
        return False


class TableStore:
    """A folder of tables in a columnar format, and the catalog database that names them.

    A table called ``serving/yearly_counts`` is ``serving_yearly_counts`` in the catalog.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        tag = re.sub(r"\W", "_", os.path.basename(self.root)).lower()
        self.database = database or f"{tag}_{hashlib.sha1(self.root.encode('utf-8')).hexdigest()[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def name(self, name: str) -> str:
        """The catalog name of a table."""
        return f"`{self.database}`.`{name.replace('/', '_')}`"

    def declare(self, name: str, schema: T.StructType, location: str, partition_by: list[str] | None = None) -> str:
        """Point the table's name at files that are already written; return the name."""
        table = self.name(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        known = self.spark.table(table).schema if self.spark.catalog.tableExists(table) else None
        plain = [(f.name, f.dataType) for f in schema]
        if not partition_by and known is not None and [(f.name, f.dataType) for f in known] == plain:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # the files of a table with a location stay
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING {self.fmt} {parts} LOCATION '{location}'")
            if partition_by:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(table)
        return table

    def overwrite(
        self, df: DataFrame, name: str, sort_by: list[str] | None = None, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the written table.

        ``sort_by`` range-partitions and sorts the files by those columns, so
        that readers filtering on a key prefix can skip row groups.
        ``partition_by`` writes one folder per value of those columns, so that
        readers filtering on them read only the matching folders.
        """
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        location = f"{self.path(name)}/{uuid4().hex}"
        writer = df.write.format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        return self.spark.table(self.declare(name, df.schema, location, partition_by))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").format(self.fmt).save(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def keyed(self, name: str, key: list[str] | str, **options) -> KeyedTable:
        return KeyedTable(self, name, key, **options)

    def scratch(self, name: str) -> str:
        """A folder for checkpoints and intermediate output of job ``name``."""
        return f"{self.root}/_work/{name}"


class KeyedTable:
    """A table with one row per key, kept in buckets.

    ``bucket`` gives a row's bucket from its key columns: by default one of ``buckets`` by hash. A bucket is rewritten by
    one task, so a large table needs many. A function of the key's first part keeps rows together that are read together.
    The rule is part of the table: one written by another rule must be written anew. ``bloom`` adds Bloom filters on the
    key, with which a lookup skips row groups.
    """

    def __init__(
        self, store: TableStore, name: str, key: list[str] | str,
        bucket: Callable[..., Column] | None = None, buckets: int = 4, bloom: bool = False,
    ):
        self.store, self.name, self.spark = store, name, store.spark
        self.path = store.path(name)
        self.key = [key] if isinstance(key, str) else list(key)
        self.bucket = bucket or (lambda *key: F.pmod(F.hash(*key), F.lit(buckets)))
        self.bloom = bloom

    def _rows(self) -> DataFrame | None:
        try:
            return self.spark.read.format(self.store.fmt).load(self.path)
        except AnalysisException:  # nothing is published yet
            return None

    def read(self) -> DataFrame | None:
        """All rows, or None when nothing was published yet."""
        rows = self._rows()
        return None if rows is None else rows.drop("bucket")

    def lookup(self, *key) -> DataFrame | None:
        """The row with this key, read from its bucket alone."""
        rows = self._rows()
        if rows is None:
            return None
        found = rows.where(F.col("bucket") == self.bucket(*map(F.lit, key)))
        for column, value in zip(self.key, key):
            found = found.where(F.col(column) == F.lit(value))
        return found.drop("bucket")

    def starting_with(self, prefix: str) -> DataFrame | None:
        """Rows whose key starts with ``prefix``; the filter reaches the files, which are sorted by key."""
        rows = self.read()
        return None if rows is None else rows.where(F.col(self.key[0]).startswith(prefix))

    def merge(
        self, updates: DataFrame, newest_by: list[str] | None = None,
        one_each: Callable[[DataFrame], DataFrame] = lambda updates: updates,
    ) -> None:
        """Put ``updates`` in the place of the stored rows with their keys; all other rows stay.

        With ``newest_by`` a row only gives way to one that is not older by these columns, and ``updates`` may hold a key
        more than once. So it may with ``one_each``, which gives one row for each key of ``updates``. Merging the same
        updates again changes nothing. Only buckets that have updates are read and rewritten. ``updates`` is evaluated
        twice, the first time for its keys alone, without ``one_each``.
        """
        bucket = self.bucket(*map(F.col, self.key)).cast("string").alias("bucket")
        # One row per bucket that changes.
        touched = [row.bucket for row in updates.select(bucket).distinct().collect()]
        if not touched:
            return
        updates = one_each(updates).withColumn("bucket", bucket)
        stored = self._rows()
        if stored is not None:
            stored = stored.withColumn("bucket", F.col("bucket").cast("string")).where(F.col("bucket").isin(touched))
        # Grouping and writing share the one shuffle by bucket.
        merged = merge_keyed(stored, updates, ["bucket", *self.key], newest_by, before=lambda rows: rows.repartition("bucket"))
        writer = merged.sortWithinPartitions("bucket", *self.key).write.mode("overwrite").format(self.store.fmt)
        if self.bloom:
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
            for column in self.key:
                writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("bucket").save(self.path)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Compute ``rows`` once, merge them into the table, and return them."""
        rows = staged(rows)
        self.merge(rows)
        return rows

    def declare(self) -> DataFrame:
        """Name the published table in the catalog and return it as read by that name."""
        return self.spark.table(self.store.declare(self.name, self._rows().schema, self.path, ["bucket"])).drop("bucket")
