"""The speed layer: report streams, latest state, running increments and live counts.

Messages are read with a declared schema, either from a Kafka topic or from a
folder of landed message files. Each job keeps its progress in a checkpoint
folder, so a stop and restart neither skips nor re-applies messages, and
writes through ``foreachBatch`` into keyed tables. Because ``foreachBatch``
may run a batch again after a failure, sinks only ever store absolute
values (the latest report, totals held in streaming state), never
add deltas, so a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.keys import compose_key
from civicflow.functions.measures import MEASURES
from civicflow.operators import reports
from civicflow.sources.layouts import MESSAGE_SCHEMA
from civicflow.sources.tables import KeyedTable, TableStore
from civicflow.streaming.block_totals import BLOCK, TOTALS_SCHEMA, BlockTotals

LATEST_TABLE = "stream/latest_reports"
REJECTS_TABLE = "stream/report_rejects"
INCREMENTS_TABLE = "stream/report_increments"
ORDER = ["ts", "partition", "offset"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Trigger = dict


def file_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (partition, offset, ts, key, value) messages landed as columnar files in ``folder`` (may be a pattern)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream of messages from a Kafka topic, in the same (partition, offset, ts, key, value) shape.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )


def _writer(stream: DataFrame, checkpoint: str, trigger: Trigger, mode: str):
    return stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)


def _block_folder(partition: Column, block: Column, *_) -> Column:
    """Bucket by block of offsets: a micro-batch rewrites only the blocks that it has messages of."""
    return F.concat_ws("-", partition, block)


def rejects_table(store: TableStore) -> KeyedTable:
    """Undecodable messages, once per (partition, offset)."""
    return store.keyed(REJECTS_TABLE, ["partition", "offset"], bucket=lambda partition, offset: _block_folder(partition, F.floor(offset / BLOCK)))


def latest_table(store: TableStore) -> KeyedTable:
    """The latest report of each neighbourhood, with its place in the topic."""
    return store.keyed(LATEST_TABLE, "neighbourhood")


def increments_table(store: TableStore) -> KeyedTable:
    """Counts of flagged reports per block of messages and ``AA_YYYY`` key."""
    return store.keyed(INCREMENTS_TABLE, ["partition", "block", "commarea_year"], bucket=_block_folder)


def start_reports(messages: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger, show: int = 20) -> StreamingQuery:
    """Keep the latest valid report of each neighbourhood, quarantine the other messages, and print each micro-batch.

    Each batch is decoded once and feeds both tables. A late message never replaces a report that is newer by (ts,
    partition, offset), and a message delivered twice changes nothing, so the stream needs no state. ``show`` is how many
    of a batch's latest reports are printed; 0 prints none.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        decoded = reports.decode_messages(batch).persist()
        try:
            rejects_table(store).merge(reports.distinct_messages(reports.rejected_reports(decoded)))
            latest = reports.latest_by_name(reports.valid_reports(decoded), with_place=True)
            latest_table(store).merge(latest, newest_by=ORDER)
            if show:
                print(f"Batch {batch_id}")
                latest.show(show, truncate=False)
        finally:
            decoded.unpersist()

    return _writer(messages, checkpoint, trigger, "append").foreachBatch(keep).start()


def latest_reports(store: TableStore) -> DataFrame:
    """The latest report of each neighbourhood so far."""
    rows = latest_table(store).read()
    if rows is None:
        rows = store.spark.createDataFrame([], "neighbourhood string, " + ", ".join(f"{m} boolean" for m in MEASURES))
    return rows.select("neighbourhood", *MEASURES)


def keyed_reports(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every decoded message with its ``AA_YYYY`` key: NULL if it is rejected or its name is not in ``lookup``.

    A report matches when its name equals a published name exactly; the year
    is the calendar year of its ts.
    """
    codes = lookup.select(F.col("community").alias("neighbourhood"), "commarea")
    valid = F.when(F.col("reject_reason").isNull(), F.col("neighbourhood"))
    named = decoded.withColumn("neighbourhood", valid).join(codes, "neighbourhood", "left")
    return named.select("partition", "offset", compose_key("commarea", F.year("ts")).alias("commarea_year"), *MEASURES)


def increments(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Counts of reports with each flag set per ``AA_YYYY`` key over a whole table of decoded messages."""
    matched = keyed_reports(reports.distinct_messages(decoded), lookup).where("commarea_year is not null")
    return matched.groupBy("commarea_year").agg(*[F.count_if(F.col(f)).alias(f) for f in MEASURES])


def start_report_increments(
    messages: DataFrame, lookup: DataFrame, store: TableStore, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Keep running totals of flagged reports in state and upsert them every micro-batch.

    State is kept per block of offsets: which of them were seen, as ranges, and the block's totals (see
    :class:`~civicflow.streaming.block_totals.BlockTotals`). A message delivered twice thus counts once, however late it
    comes again, while a block that has arrived in full takes one range. The sink receives absolute totals, so replays
    are harmless. Sets the session's state store to RocksDB, which this kind of state needs.
    """
    store.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    placed = keyed_reports(reports.decode_messages(messages), lookup).withColumn("block", F.floor(F.col("offset") / BLOCK))
    totals = placed.groupBy("partition", "block").transformWithStateInPandas(
        BlockTotals(), outputStructType=TOTALS_SCHEMA, outputMode="Update", timeMode="None"
    )

    def keep(batch: DataFrame, _: int) -> None:
        # Merging reads its updates twice; without this, each time would run the state again.
        batch.persist()
        try:
            increments_table(store).merge(batch)
        finally:
            batch.unpersist()

    return _writer(totals, checkpoint, trigger, "update").foreachBatch(keep).start()


def report_increments(store: TableStore) -> DataFrame:
    """Counts of flagged reports per ``AA_YYYY`` key so far."""
    rows = increments_table(store).read()
    if rows is None:
        rows = store.spark.createDataFrame([], TOTALS_SCHEMA)
    return rows.groupBy("commarea_year").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def live_totals(counters: DataFrame, streamed: DataFrame) -> DataFrame:
    """Batch counters plus streamed increments per key, merged on read; a missing side counts 0."""
    cols = ["commarea_year", *MEASURES]
    parts = counters.select(*cols).unionByName(streamed.select(*cols))
    return parts.groupBy("commarea_year").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
