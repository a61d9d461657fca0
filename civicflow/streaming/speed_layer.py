"""Speed-layer jobs over a landed folder, each taking ``(spark, landed_dir)``.

The streaming jobs read the folder's report messages as a stream, run until
every available message is processed (``availableNow``), and return the
keyed table they maintain. Their checkpoints live in the folder's table
store, so running a job again resumes where it stopped: already processed
messages are neither skipped nor applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import reports
from civicflow.operators.numbering import numbered
from civicflow.plans.batch import area_lookup_frame, batch_layer_build, lookup_table, yearly_counters, yearly_table
from civicflow.plans.inputs import LandedInputs
from civicflow.plans.serving import area_report_rows
from civicflow.sources.tables import TableStore, path_exists, store_for
from civicflow.streaming import jobs

# A pattern, so that a stream finds the table both as one file and as a folder of part files.
MESSAGES_FILE = "report_messages.[p]arquet"
TOPIC_TABLE = "topic/reports"
RUN_TO_END = {"availableNow": True}


def write_to_topic(messages: DataFrame, store: TableStore, kafka: dict | None = None) -> None:
    """Append messages to the report topic; a failed write fails the job.

    A folder topic has one partition, whose offsets go on from the last one without gaps, in order of ts and then
    submission_id. Submissions that the topic holds already are left out, so that publishing them again adds nothing.
    :func:`civicflow.streaming.jobs.file_messages` reads the topic as a stream.

    ``kafka`` holds writer options (``kafka.bootstrap.servers``, ``topic``) to
    produce to Kafka; without it the topic is a folder of columnar files.
    """
    if kafka:
        messages.select("key", "value").write.format("kafka").options(**kafka).save()
        return
    first = 0
    messages = messages.select("submission_id", "ts", "key", "value")
    if path_exists(store.spark, store.path(TOPIC_TABLE), store.fmt):
        sent = store.spark.read.format(store.fmt).load(store.path(TOPIC_TABLE))
        first = 1 + (sent.agg(F.max("offset")).first()[0] or 0) if not sent.isEmpty() else 0
        messages = messages.join(sent.select("submission_id"), "submission_id", "left_anti")
    placed = numbered(messages, "ts", "submission_id", name="offset")
    store.append(
        placed.select(F.lit(0).alias("partition"), (F.col("offset") + first).alias("offset"), "ts", "key", "value", "submission_id"),
        TOPIC_TABLE,
    )


def publish_reports(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Turn form submissions into keyed JSON report messages and append them to the topic."""
    messages = reports.encode_submissions(LandedInputs(spark, landed_dir).submissions())
    write_to_topic(messages, store_for(spark, landed_dir))
    return messages.drop("ts")


def _decoded(spark: SparkSession, landed_dir: str) -> DataFrame:
    return reports.decode_messages(reports.distinct_messages(LandedInputs(spark, landed_dir).messages()))


def decode_reports(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed reports from the landed messages, one per message; rejects go to a rejects output.

    Messages are decoded once and written as one table partitioned by
    validity: the ``valid=false`` folder is the rejects output, and the
    ``valid=true`` folder is returned as the typed reports.
    """
    decoded = _decoded(spark, landed_dir).withColumn("valid", F.col("reject_reason").isNull())
    written = store_for(spark, landed_dir).overwrite(decoded, "reports/decoded", partition_by=["valid"])
    # Partition values read back as text; the filter keeps to the valid=true folder.
    return reports.valid_reports(written.where(F.col("valid").cast("string") == F.lit("true")))


def report_rejects(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed messages that cannot be decoded, one per message, with their text unchanged."""
    return reports.rejected_reports(_decoded(spark, landed_dir)).select("partition", "offset", "ts", "value")


def unknown_report_names(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Names in valid reports that the published lookup does not know, with message counts and times.

    Messages are first reduced to one row per name (map-side, so a name that
    sends a large share of the messages costs nothing extra), and only those
    rows are compared with the lookup.
    """
    valid = reports.valid_reports(_decoded(spark, landed_dir))
    per_name = valid.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    known = area_lookup_frame(spark, landed_dir).select(F.col("community").alias("neighbourhood"))
    return per_name.join(known, "neighbourhood", "left_anti")


def report_latency(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How many hours valid reports arrive behind newer ones, per neighbourhood and year, to size watermarks."""
    return reports.latency_by_name(reports.valid_reports(_decoded(spark, landed_dir)))


def _stream_paths(store: TableStore, job: str) -> str:
    return store.scratch(f"checkpoints/{job}")


def latest_reports_stream(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Run the report stream over the landed messages; return each neighbourhood's latest report.

    The same stream quarantines rejected messages in the rejects table.
    """
    return run_latest_reports(spark, f"{landed_dir}/{MESSAGES_FILE}", store_for(spark, landed_dir))


def submissions_store(spark: SparkSession, landed_dir: str) -> TableStore:
    """Where the topic of the form submissions, its tables and its checkpoints lie, apart from the landed messages'."""
    return TableStore(spark, store_for(spark, landed_dir).path("submitted"))


def speed_layer_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Publish the form submissions to a topic, stream the topic, and return each neighbourhood's latest report."""
    store = submissions_store(spark, landed_dir)
    write_to_topic(reports.encode_submissions(LandedInputs(spark, landed_dir).submissions()), store)
    return run_latest_reports(spark, store.path(TOPIC_TABLE), store)


def run_latest_reports(spark: SparkSession, messages: str, store: TableStore) -> DataFrame:
    """Run the report stream to the end of the messages at a path; return the latest reports."""
    jobs.start_reports(jobs.file_messages(spark, messages), store, _stream_paths(store, "reports"), RUN_TO_END).awaitTermination()
    return jobs.latest_reports(store)


def run_increments(spark: SparkSession, messages: str, lookup: DataFrame, store: TableStore) -> DataFrame:
    """Run the increments stream to the end of the messages at a path; return the counts so far."""
    stream = jobs.file_messages(spark, messages)
    jobs.start_report_increments(stream, lookup, store, _stream_paths(store, "increments"), RUN_TO_END).awaitTermination()
    return jobs.report_increments(store)


def report_increments_stream(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Running per-area-year counts of streamed flagged reports, kept apart from the batch counts."""
    lookup = area_lookup_frame(spark, landed_dir)
    return run_increments(spark, f"{landed_dir}/{MESSAGES_FILE}", lookup, store_for(spark, landed_dir))


def live_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current totals: the batch counter table plus streamed increments, merged when read."""
    return jobs.live_totals(yearly_counters(spark, landed_dir), report_increments_stream(spark, landed_dir))


def application_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the batch layer, stream the form submissions, and report every neighbourhood's years with both counted in.

    A submission counts for its neighbourhood's area and the year it was submitted in, once for each flag it sets. Its
    counts stay apart from the batch counters and are added when the report is read, so neither a repeated build nor a
    replayed message changes the report.
    """
    batch_layer_build(spark, landed_dir)
    speed_layer_build(spark, landed_dir)
    store, submitted = store_for(spark, landed_dir), submissions_store(spark, landed_dir)
    lookup = lookup_table(store).read()
    streamed = run_increments(spark, submitted.path(TOPIC_TABLE), lookup, submitted)
    return area_report_rows(lookup, jobs.live_totals(yearly_table(store, "serving/yearly_counters").read(), streamed))
