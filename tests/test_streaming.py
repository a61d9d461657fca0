"""Streams give the batch answer whatever the micro-batch split, across restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from civicflow.functions.measures import MEASURES
from civicflow.operators import dimensions, reports
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.layouts import MESSAGE_SCHEMA
from civicflow.sources.tables import KeyedTable, TableStore
from civicflow.streaming import block_totals, jobs, speed_layer

from table_helpers import as_bag, data_dir, duck_over

RUN_TO_END = {"availableNow": True}


def split_messages(spark, folder, parts):
    """Land the test messages as ``parts`` files, each holding every ``parts``-th offset range."""
    messages = LandedInputs(spark, data_dir("sf0.01")).messages()
    bucketed = messages.withColumn("b", F.abs(F.hash("partition", "offset")) % parts)
    for b in range(parts):
        bucketed.where(F.col("b") == b).drop("b").coalesce(1).write.parquet(os.path.join(folder, f"batch-{b:03d}"))
    return messages


def land(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


def run_latest(spark, folder, store, checkpoint):
    stream = jobs.file_messages(spark, folder, max_files_per_trigger=1)
    jobs.start_reports(stream, store, checkpoint, RUN_TO_END).awaitTermination()
    return jobs.latest_reports(store)


def run_increments(spark, folder, store, checkpoint, lookup):
    stream = jobs.file_messages(spark, folder, max_files_per_trigger=1)
    jobs.start_report_increments(stream, lookup, store, checkpoint, RUN_TO_END).awaitTermination()
    return jobs.report_increments(store)


def test_streams_match_batch_across_restart(spark, run_dir):
    staged = os.path.join(run_dir, "staged_messages")
    messages = split_messages(spark, staged, 6)
    names = sorted(os.listdir(staged))
    landing = os.path.join(run_dir, "landing")
    store = TableStore(spark, os.path.join(run_dir, "stream_store"))
    cp_latest = os.path.join(run_dir, "cp_latest")
    cp_inc = os.path.join(run_dir, "cp_increments")
    lookup = dimensions.area_lookup(LandedInputs(spark, data_dir("sf0.01")).areas())

    # Deliver the same two files twice, so some messages arrive twice.
    land(staged, landing, names[:3])
    land(staged, os.path.join(landing, "again"), names[1:3])
    run_latest(spark, landing, store, cp_latest)
    run_increments(spark, landing, store, cp_inc, lookup)

    # Stop, land the rest, restart from the checkpoints.
    land(staged, landing, names[3:])
    latest = run_latest(spark, landing, store, cp_latest)
    inc = run_increments(spark, landing, store, cp_inc, lookup)

    decoded = reports.decode_messages(messages)
    valid = reports.valid_reports(decoded)
    rejected = reports.distinct_messages(reports.rejected_reports(decoded))
    assert as_bag(jobs.rejects_table(store).read().select(*rejected.columns).collect()) == as_bag(rejected.collect()) != []
    assert as_bag(latest.collect()) == as_bag(reports.latest_by_name(valid).collect())
    expected_inc = jobs.increments(decoded, lookup)
    assert as_bag(inc.collect()) == as_bag(expected_inc.collect())

    # A run with nothing new changes nothing.
    assert as_bag(run_latest(spark, landing, store, cp_latest).collect()) == as_bag(latest.collect())
    assert as_bag(run_increments(spark, landing, store, cp_inc, lookup).collect()) == as_bag(inc.collect())


def test_replayed_publish_is_harmless(spark, run_dir):
    store = TableStore(spark, os.path.join(run_dir, "replay_store"))
    table = store.keyed("increments", "commarea_year")
    schema = "commarea_year string, street_lights bigint"
    first = spark.createDataFrame([("03_2019", 1), ("41_2019", 2)], schema)
    table.publish(first)
    update = spark.createDataFrame([("03_2019", 5)], schema)
    table.publish(update)
    once = as_bag(table.read().collect())
    table.publish(update)
    twice = as_bag(table.read().collect())
    assert once == twice == [("03_2019", 5), ("41_2019", 2)]


def test_late_message_does_not_replace_newer(spark):
    import datetime as dt

    # Made-up messages: the older report arrives after the newer one.
    rows = [
        (0, 5, dt.datetime(2020, 5, 1), '{"neighbourhood":"NORTH","rodents":true}'),
        (0, 6, dt.datetime(2020, 4, 1), '{"neighbourhood":"NORTH","graffiti":true}'),
        (1, 1, dt.datetime(2020, 5, 1), '{"neighbourhood":"SOUTH","potholes":true}'),
        (1, 2, dt.datetime(2020, 5, 2), '{"neighbourhood":"SOUTH"}'),
        (1, 3, dt.datetime(2020, 5, 3), '{bad'),
        (1, 4, dt.datetime(2020, 5, 3), '{"neighbourhood":"", "rodents":true}'),
        (1, 5, dt.datetime(2020, 5, 3), '{"neighbourhood":"EAST", "rodents":"true"}'),
        (1, 6, dt.datetime(2020, 5, 3), '{"neighbourhood":7}'),
        (1, 7, dt.datetime(2020, 5, 3), '{"neighbourhood":"WEST", "extra": {"x": [1, 2]}}'),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp_ntz, value string")
    decoded = reports.decode_messages(df)
    latest = {r.neighbourhood: r for r in reports.latest_by_name(reports.valid_reports(decoded)).collect()}
    assert latest["NORTH"].rodents is True and latest["NORTH"].graffiti is False
    assert latest["SOUTH"].potholes is False
    assert latest["WEST"].rodents is False
    assert sorted(r.offset for r in reports.rejected_reports(decoded).collect()) == [3, 4, 5, 6]


def test_blocks_remember_ranges_instead_of_messages():
    import numpy as np
    import random

    for seed in range(30):
        pick, seen = random.Random(seed), set()
        starts = stops = np.empty(0, np.int64)
        for _ in range(12):  # out of order, and with repeats
            at = np.array(sorted({pick.randrange(60) for _ in range(pick.randint(1, 15))}))
            new = at[block_totals.unseen(at, starts, stops)]
            assert set(new.tolist()) == set(at.tolist()) - seen
            if len(new):
                starts, stops = block_totals.with_offsets(new, starts, stops)
            seen |= set(at.tolist())
            assert [i for a, b in zip(starts, stops) for i in range(a, b)] == sorted(seen)
            assert (starts[1:] > stops[:-1]).all()
        rest = np.array(sorted(set(range(60)) - seen), np.int64)
        starts, stops = block_totals.with_offsets(rest, starts, stops)
        assert (starts.tolist(), stops.tolist()) == ([0], [60])


def test_messages_delivered_twice_and_out_of_order_count_once(spark, tmp_path):
    """Made-up messages in several blocks; the second delivery repeats the first and fills its gaps."""
    lookup = spark.createDataFrame([("NORTH", "07")], "community string, commarea string")
    names = {0: "NORTH", 1: "NOWHERE", 2: ""}
    message = lambda i: (i % 2, i * 40_000, datetime(2020 + i % 2, 5, 1), None, f'{{"neighbourhood":"{names[i % 5 % 3]}","rodents":true}}')
    deliveries = [[9, 3, 5, 1], [9, 3, 8, 2, 0], [7, 6, 5, 4, 3, 2, 1, 0]]
    store = TableStore(spark, str(tmp_path / "store"))
    for n, delivery in enumerate(deliveries):
        spark.createDataFrame([message(i) for i in delivery], MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / str(n)))
        got = run_increments(spark, str(tmp_path / "in" / "*"), store, str(tmp_path / "check"), lookup)
        arrived = spark.createDataFrame([message(i) for d in deliveries[: n + 1] for i in d], MESSAGE_SCHEMA)
        expected = jobs.increments(reports.decode_messages(arrived), lookup)
        assert as_bag(got.collect()) == as_bag(expected.collect()) != []


def test_each_micro_batch_is_decoded_once_and_printed(spark, tmp_path, monkeypatch, capsys):
    good, bad = '{"neighbourhood":"NORTH","rodents":true}', "{bad"
    rows = [(0, i, datetime(2020, 5, 1 + i), None, good if i % 2 else bad) for i in range(6)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "in"))
    decoded = []
    decode = reports.decode_messages
    monkeypatch.setattr(reports, "decode_messages", lambda df: decoded.append(1) or decode(df))
    store = TableStore(spark, str(tmp_path / "store"))
    latest = run_latest(spark, str(tmp_path / "in"), store, str(tmp_path / "check"))
    assert [r.neighbourhood for r in latest.collect()] == ["NORTH"]
    assert jobs.rejects_table(store).read().count() == 3
    printed = capsys.readouterr().out
    assert printed.count("Batch ") == len(decoded) > 0 and "NORTH" in printed


def test_offsets_follow_the_time_of_submission(spark, tmp_path):
    day = lambda n: datetime(2021, 1, n)
    sent = [(5, day(3), "A"), (9, day(1), "B"), (1, day(2), "C"), (7, day(2), "")]
    schema = "submission_id long, submitted_at timestamp_ntz, neighbourhood string, " + ", ".join(f"{m} string" for m in MEASURES)
    store = TableStore(spark, str(tmp_path))
    topic = lambda: [(r.offset, r.submission_id) for r in spark.read.parquet(store.path(speed_layer.TOPIC_TABLE)).orderBy("offset").collect()]
    for rows in (sent, sent):  # publishing again adds nothing
        speed_layer.write_to_topic(reports.encode_submissions(spark.createDataFrame([(*r, *["1"] * 5) for r in rows], schema)), store)
        assert topic() == [(0, 9), (1, 1), (2, 7), (3, 5)]
    speed_layer.write_to_topic(reports.encode_submissions(spark.createDataFrame([(2, day(1), "D", *["1"] * 5)], schema)), store)
    assert topic()[-1] == (4, 2)


def test_submissions_reach_the_latest_reports(spark):
    folder = data_dir("sf0.001")
    flags = ", ".join(f"arg_max(coalesce({m}, '') != '', (submitted_at, submission_id))" for m in MEASURES)
    expected = duck_over(folder).sql(f"SELECT neighbourhood, {flags} FROM report_submissions WHERE neighbourhood != '' GROUP BY 1")
    expected = as_bag(expected.fetchall())
    assert as_bag(speed_layer.speed_layer_build(spark, folder).collect()) == expected
    assert as_bag(speed_layer.speed_layer_build(spark, folder).collect()) == expected


def test_fields_of_other_types_are_told_apart(spark):
    """Made-up messages, each with the reason it is rejected for and its rodents flag as far as it reads as one."""
    cases = [
        ('{"neighbourhood":"A","rodents":true}', None, True),
        ('{"neighbourhood":"A","RODENTS":true,"x":[1]}', None, False),
        ('{"neighbourhood":"A","rodents":"true"}', "rodents not a boolean", True),
        ('{"neighbourhood":"A","rodents":null}', "rodents not a boolean", False),
        ('{"neighbourhood":"A","rodents":{"a":true}}', "rodents not a boolean", False),
        ('{"neighbourhood":["A"],"rodents":true}', "name not a string", True),
        ('[{"neighbourhood":"A"}]', "name not a string", False),
        ("null", "name not a string", False),
        ('{"neighbourhood":"","rodents":3}', "empty name", True),
        ('{"neighbourhood":"A"},1', "malformed json", False),
        ("", "malformed json", False),
        (None, "malformed json", False),
    ]
    rows = [(0, i, None, text) for i, (text, _, _) in enumerate(cases)]
    decoded = reports.decode_messages(spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp_ntz, value string"))
    assert [(r.value, r.reject_reason, r.rodents) for r in decoded.orderBy("offset").collect()] == cases
    # The plan searches the text for its fields once, not once per field.
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0]") == 1 and "$.rodents" not in plan


def test_state_runs_once_per_micro_batch(spark, tmp_path, monkeypatch):
    rows = [(0, i, datetime(2020, 5, 1), None, '{"neighbourhood":"NORTH","rodents":true}') for i in range(3)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "in"))
    kept, merge = [], KeyedTable.merge

    def watched(table, updates, *args):
        kept.append(updates.storageLevel.useDisk)  # merging evaluates its updates twice
        merge(table, updates, *args)

    monkeypatch.setattr(KeyedTable, "merge", watched)
    lookup = spark.createDataFrame([("NORTH", "07")], "community string, commarea string")
    got = run_increments(spark, str(tmp_path / "in"), TableStore(spark, str(tmp_path / "store")), str(tmp_path / "check"), lookup)
    assert [(r.commarea_year, r.rodents) for r in got.collect()] == [("07_2020", 3)]
    assert kept and all(kept)
