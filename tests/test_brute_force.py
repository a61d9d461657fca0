"""Jobs without a reference SQL, checked against plain-Python versions, round trips or tolerances."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from civicflow.operators import chains, reports
from civicflow.operators.serving import merge_keyed
from civicflow.operators.conform import conform
from civicflow.plans import analytics, batch, serving
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.landed import csv_scan
from civicflow.sources.layouts import COMMUNITY_AREAS
from civicflow.streaming import speed_layer

from table_helpers import data_dir

SF = "sf0.01"


def brute_chains(pairs, numbers):
    parent = {}
    for node, p in pairs:
        p = None if p is None else p.strip(" ")
        if p:
            parent.setdefault(node, set()).add(p)
    parent = {k: min(v) for k, v in parent.items()}
    out = {}
    for node in parent:
        seen, cur, depth = {node}, parent[node], 1
        while cur in parent:
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[node] = (cur, depth, cur in numbers if cur is not None else False)
    return out


def test_duplicate_chains_match_brute_force(spark):
    text = LandedInputs(spark, data_dir(SF)).text("service_requests").select("sr_number", "parent_sr_number")
    rows = text.collect()
    expected = brute_chains([(r[0], r[1]) for r in rows], {r[0] for r in rows})
    got = {r.sr_number: (r.root_sr_number, r.depth, r.root_in_table) for r in chains.duplicate_chains(text).collect()}
    assert got == expected


def test_duplicate_chains_cycles_and_odd_parents(spark):
    # Made-up request numbers: a chain of three, a two-node cycle, a self-loop,
    # a node leading into the cycle, padded and blank parents, two parents.
    pairs = [
        ("A", "B"), ("B", " C "), ("C", None), ("X", "Y"), ("Y", "X"), ("Z", "Z"), ("W", "X"),
        ("P", "   "), ("Q", "R"), ("Q", "C"), ("Q", "C"), ("D", "MISSING"),
    ]
    df = spark.createDataFrame(pairs, "sr_number string, parent_sr_number string")
    got = {r.sr_number: (r.root_sr_number, r.depth, r.root_in_table) for r in chains.duplicate_chains(df).collect()}
    assert got == brute_chains(pairs, {p[0] for p in pairs})
    assert got["A"] == ("C", 2, True)
    assert got["X"] == (None, None, False)
    assert got["W"] == (None, None, False)
    assert got["Z"] == (None, None, False)
    assert got["Q"] == ("C", 1, True)
    assert got["D"] == ("MISSING", 1, False)
    assert "P" not in got


def test_latest_versions_choose_newest_row(spark):
    current = LandedInputs(spark, data_dir(SF)).current()
    rows = current.collect()
    best = {}
    for r in rows:
        ts = r.last_modified_date
        cur = best.get(r.sr_number)
        if cur is None or (ts is not None and (cur is None or cur.last_modified_date is None or ts > cur.last_modified_date)):
            best[r.sr_number] = r
    got = merge_keyed(None, current, "sr_number", ["last_modified_date"]).collect()
    assert len(got) == len(best)
    all_rows = {tuple(r) for r in rows}
    for r in got:
        assert tuple(r) in all_rows
        assert r.last_modified_date == best[r.sr_number].last_modified_date


def test_latest_version_merge_ignores_older(spark):
    schema = "sr_number string, status string, last_modified_date timestamp_ntz"
    import datetime as dt

    stored = spark.createDataFrame([("A", "open", dt.datetime(2020, 1, 2)), ("B", "open", None)], schema)
    incoming = spark.createDataFrame(
        [("A", "stale", dt.datetime(2020, 1, 1)), ("B", "closed", dt.datetime(2020, 1, 1)), ("C", "new", None)], schema
    )
    got = {r.sr_number: r.status for r in merge_keyed(stored, incoming, "sr_number", ["last_modified_date"]).collect()}
    assert got == {"A": "open", "B": "closed", "C": "new"}


def test_current_requests_latest_version_job(spark):
    got = analytics.current_requests_latest_version(spark, data_dir(SF))
    assert got.count() == got.select("sr_number").distinct().count()
    assert got.columns == LandedInputs(spark, data_dir(SF)).current().columns


def test_resolution_quantiles_within_rank_tolerance(spark):
    current = LandedInputs(spark, data_dir(SF)).current()
    got = {r.sr_type: r for r in analytics.resolution_quantiles(current).collect()}
    groups = {}
    for r in current.collect():
        if r.sr_type is None or r.created_date is None or r.closed_date is None or r.closed_date < r.created_date:
            continue
        groups.setdefault(r.sr_type, []).append((r.closed_date - r.created_date).total_seconds() / 3600.0)
    assert set(got) == set(groups)
    for sr_type, hours in groups.items():
        hours.sort()
        n = len(hours)
        assert got[sr_type].requests == n
        for q, value in ((0.5, got[sr_type].p50_hours), (0.9, got[sr_type].p90_hours)):
            ranks = [i + 1 for i, h in enumerate(hours) if math.isclose(h, value, abs_tol=1e-9)]
            assert ranks, f"{value} is not a value of {sr_type}"
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_distinct_requests_within_tolerance(spark):
    current = LandedInputs(spark, data_dir(SF)).current()
    got = analytics.distinct_requests(current).collect()
    exact = {}
    rows = {}
    for r in current.collect():
        if r.community_area is None or r.created_date is None:
            continue
        k = (str(r.community_area), r.created_date.year)
        exact.setdefault(k, set()).add(r.sr_number)
        rows[k] = rows.get(k, 0) + 1
    assert len(got) == len(exact)
    errors = []
    for r in got:
        k = (r.commarea, r.year)
        assert r.rows_total == rows[k]
        errors.append(abs(r.distinct_requests - len(exact[k])) / len(exact[k]))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quality_report_counts(spark):
    report = {(r.table_name, r.column_name): r for r in batch.ingest_quality_report(spark, data_dir(SF)).collect()}
    text = LandedInputs(spark, data_dir(SF)).text("service_requests").select("community_area", "created_date").collect()
    missing = sum(1 for r in text if r[0] is None or r[0].strip(" ") == "")
    row = report[("service_requests", "community_area")]
    assert row.rows_total == len(text)
    assert row.missing == missing
    assert row.readable + row.missing + row.unreadable == row.rows_total
    assert ("service_requests", "sr_type") not in report
    assert row.unreadable > 0


def test_publish_reports_round_trip(spark):
    messages = speed_layer.publish_reports(spark, data_dir(SF))
    submissions = {r.submission_id: r for r in LandedInputs(spark, data_dir(SF)).submissions().collect()}
    for r in messages.collect():
        body = json.loads(r.value)
        sub = submissions[r.submission_id]
        assert r.key == sub.neighbourhood
        assert body.get("neighbourhood") == sub.neighbourhood
        assert ("neighbourhood" in body) == (sub.neighbourhood is not None)
        for flag in ("street_lights", "rodents", "graffiti", "potholes", "sanitation_codes"):
            assert body[flag] is bool(getattr(sub, flag))
            assert getattr(r, flag) is body[flag]


def test_published_messages_decode_back(spark):
    messages = speed_layer.publish_reports(spark, data_dir(SF))
    framed = messages.select(
        F.lit(0).alias("partition"), F.col("submission_id").alias("offset"), F.current_timestamp().cast("timestamp_ntz").alias("ts"), "value"
    )
    decoded = reports.decode_messages(framed)
    named = messages.where(F.col("neighbourhood").isNotNull() & (F.col("neighbourhood") != "")).count()
    assert reports.valid_reports(decoded).count() == named


def test_csv_ingest_dirty_values(spark, run_dir):
    folder = os.path.join(run_dir, "csv_areas")
    os.makedirs(folder)
    # Made-up dimension rows with dirty values: blanks, fractions, out-of-range codes,
    # doubled quotes, a short row and a long row.
    lines = [
        "geom,perimeter,area,commarea,commarea_id,area_number,community,area_num1,shape_area,shape_len",
        '"POLYGON ((1 2, 3 4))",0,0,0,0, 12 ,"a, ""b""",12,1.5,2.5',
        "P,0,0,0,0,12.7,NORTH,12,x,",
        "P,0,0,0,0,128,SOUTH",
        "P,0,0,0,0,,EAST,1,1,1,extra",
    ]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    typed = conform(csv_scan(spark, folder, COMMUNITY_AREAS), COMMUNITY_AREAS).collect()
    assert [r.area_number for r in typed] == [12, 12, None, None]
    assert typed[0].community == 'a, "b"'
    assert typed[0].shape_area == 1.5
    assert typed[1].shape_area is None
    assert typed[2].area_num1 is None
    assert typed[3].shape_len == 1.0
    out = os.path.join(run_dir, "typed_areas")
    conform(csv_scan(spark, folder, COMMUNITY_AREAS), COMMUNITY_AREAS).write.parquet(out)
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == sorted(map(tuple, typed), key=str)


@pytest.mark.parametrize("name", ["service_requests", "hist_rodent", "community_areas"])
def test_ingest_keeps_every_row_and_column(spark, name):
    typed = batch.ingest_export(spark, data_dir(SF), name, preview=False)
    landed = LandedInputs(spark, data_dir(SF)).text(name)
    assert typed.count() == landed.count()
    assert typed.columns == landed.columns


def test_forecast_of_a_straight_line(spark):
    schema = "commarea_year string, street_lights bigint, rodents bigint, graffiti bigint, potholes bigint, sanitation_codes bigint"
    rows = [(f"05_{2015 + i}", 10 + 2 * i, 5, 0, 100 - 10 * i, 1) for i in range(5)]
    got = {r.measure: r for r in analytics.linear_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert got["street_lights"].forecast_year == 2020
    assert got["street_lights"].forecast == pytest.approx(20.0)
    assert got["rodents"].forecast == pytest.approx(5.0)
    assert got["potholes"].forecast == pytest.approx(50.0)


def test_cells_to_map_has_five_entries(spark):
    maps = serving.cells_to_map(spark, data_dir(SF)).collect()
    assert maps and all(len(r.cells) == 5 for r in maps)
