"""Cases that once lost rows, never ended, or accepted wrong input. All rows here are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from table_helpers import as_bag, data_dir

from civicflow.functions.keys import compose_key
from civicflow.operators import reports
from civicflow.operators.chains import resolve_roots
from civicflow.plans import analytics, batch
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.layouts import ALL_LAYOUTS, MESSAGE_SCHEMA
from civicflow.sources.tables import TableStore
from civicflow.streaming import jobs, speed_layer


@pytest.fixture()
def landed(tmp_path):
    """A copy of the small tables that a test may change."""
    folder = tmp_path / "landed"
    # Contents alone: the given tables may be read-only.
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    return str(folder)


@pytest.mark.parametrize("job", [speed_layer.latest_reports_stream, speed_layer.report_increments_stream, speed_layer.live_counts])
def test_streams_read_a_table_of_part_files(spark, landed, tmp_path, job):
    one_file = as_bag(job(spark, data_dir("sf0.001")).collect())
    messages = spark.read.parquet(f"{landed}/report_messages.parquet").repartition(4).persist()
    messages.count()
    os.rename(f"{landed}/report_messages.parquet", tmp_path / "single.parquet")
    messages.write.parquet(f"{landed}/report_messages.parquet")
    assert as_bag(job(spark, landed).collect()) == one_file != []


def test_only_a_single_json_value_is_a_message(spark):
    good = '{"neighbourhood":"A"}'
    texts = [good, good + " trailing", good + "}", good + good, f"{good},{good}", "{", "[1]", "", f" {good} "]
    rows = [(0, i, None, None, text) for i, text in enumerate(texts)]
    decoded = reports.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sorted(r.offset for r in reports.valid_reports(decoded).collect()) == [0, 8]


def test_no_messages_decode_to_no_reports(spark, landed, tmp_path):
    os.rename(f"{landed}/report_messages.parquet", tmp_path / "full.parquet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{landed}/report_messages.parquet")
    assert speed_layer.decode_reports(spark, landed).count() == 0


def test_chains_end_beside_a_cycle(spark):
    """Rounds follow the longest chain, however many edges there are."""
    pairs = spark.range(600_000).select(F.concat(F.lit("p"), "id").alias("node"), F.concat(F.lit("q"), "id").alias("parent"))
    few = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("x", "y"), ("y", "z")]
    got = {r.node: (r.root, r.depth) for r in resolve_roots(pairs.union(spark.createDataFrame(few, ["node", "parent"]))).where("node < 'p' or node > 'q'").where("length(node) < 5 and node not like 'p%'").collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": (None, None), "into": (None, None), "x": ("z", 2), "y": ("z", 1)}


def test_publishing_keeps_old_keys_but_returns_the_new(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).keyed("t", "k")
    table.publish(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"))
    returned = table.publish(spark.createDataFrame([("b", 2), ("c", 2)], "k string, n int"))
    assert as_bag(returned.collect()) == [("b", 2), ("c", 2)]
    assert as_bag(table.read().collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_published_submissions_can_be_streamed(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    sent = reports.encode_submissions(LandedInputs(spark, landed).submissions())
    for _ in range(2):  # publishing again repeats messages, it does not add any
        speed_layer.write_to_topic(sent, store)
    messages = jobs.file_messages(spark, store.path(speed_layer.TOPIC_TABLE))
    jobs.start_reports(messages, store, str(tmp_path / "check"), {"availableNow": True}).awaitTermination()
    assert jobs.latest_reports(store).count() == sent.where("key != ''").select("key").distinct().count()


def test_batch_layer_loads_comma_separated_exports(spark, landed, tmp_path):
    for layout in ALL_LAYOUTS:
        table = spark.read.parquet(f"{landed}/{layout.name}.parquet")
        table.write.option("header", True).option("escape", '"').option("emptyValue", "").csv(f"{landed}/{layout.name}.csv")
    from_csv = batch.build_batch_layer(spark, landed, TableStore(spark, str(tmp_path / "csv")), fmt="csv")
    from_parquet = batch.build_batch_layer(spark, landed, TableStore(spark, str(tmp_path / "parquet")))
    assert as_bag(from_csv.collect()) == as_bag(from_parquet.collect()) != []


def test_hours_ignore_the_session_time_zone(spark):
    rows = spark.sql("select 'x' sr_type, timestamp_ntz'2019-03-10 01:30:00' created_date, timestamp_ntz'2019-03-10 04:30:00' closed_date")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")  # its clocks went forward that night
    try:
        assert analytics.resolution_quantiles(rows).first()["p50_hours"] == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_years_have_four_digits(spark):
    assert spark.range(1).select(compose_key(F.lit(25), F.lit(19))).first()[0] == "25_0019"
