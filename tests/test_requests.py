"""Request-level jobs against reference SQL and brute force, and report latency by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicflow.operators.boundaries import area_at, read_polygons
from civicflow.operators.reports import latency_by_name
from civicflow.plans import request_sql, requests
from table_helpers import as_bag, data_dir, duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (requests.unified_requests, request_sql.UNIFIED_REQUESTS_SQL),
    (requests.open_requests_by_month, request_sql.OPEN_REQUESTS_BY_MONTH_SQL),
    (requests.yearly_counts_by_ward, request_sql.YEARLY_COUNTS_BY_WARD_SQL),
    (requests.yearly_counts_audit, request_sql.YEARLY_COUNTS_AUDIT_SQL),
    (requests.service_by_income, request_sql.SERVICE_BY_INCOME_SQL),
    (requests.already_reported_nearby, request_sql.ALREADY_REPORTED_NEARBY_SQL),
])
def test_job_equals_reference_sql(spark, folder, job, sql):
    assert as_bag(job(spark, data_dir(folder)).collect()) == as_bag(duck_over(data_dir(folder)).sql(sql).fetchall())


def test_points_find_their_area(spark):
    square = "((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"
    areas = spark.createDataFrame(
        [(7, f"MULTIPOLYGON ({square}, ((10 10, 12 10, 11 12, 10 10)))"), (3, "MULTIPOLYGON (((3 3, 9 3, 9 9, 3 9, 3 3)))"),
         (3, ""), (4, None), (5, "MULTIPOLYGON (((0 0, 9"), (None, f"MULTIPOLYGON ({square})")],
        "area_number tinyint, geom string",
    )
    points = {(0.5, 0.5): 7, (1.5, 1.5): None, (3.5, 3.5): 3, (11.0, 10.5): 7, (8.0, 8.0): 3, (20.0, 1.0): None, (None, 1.0): None}
    rows = spark.createDataFrame(list(points), "x double, y double")
    assert {(r.x, r.y): r.area for r in rows.select("x", "y", area_at(areas, "x", "y").alias("area")).collect()} == points
    assert read_polygons("POINT (1 2)") == []


def test_only_requests_without_a_valid_area_are_located(spark):
    folder = data_dir("sf0.001")
    got = requests.locate_missing_areas(spark, folder)
    assert got.count() > 0 and got.filter("located_area is not null").count() > 0
    unified = requests.unified_requests_frame(spark, folder).filter("area between 1 and 77")
    assert got.filter("source != 'service_requests'").join(unified, ["source", "request_number"], "left_semi").count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_latency_is_measured_within_a_partition(spark, zone):
    pick, start = random.Random(4), dt.datetime(2019, 3, 9, 20)
    rows = [(p, i * 3, start + dt.timedelta(minutes=10 * i - pick.choice([0, 0, 0, 200])), pick.choice("AB")) for p in range(2) for i in range(150)]
    lags: dict[str, list[float]] = {}
    for p, offset, ts, name in rows:
        before = [t for q, o, t, _ in rows if q == p and o < offset]
        lags.setdefault(name, []).append(max(0.0, (max(before, default=ts) - ts).total_seconds() / 3600))
    expected = []
    for name, found in lags.items():
        p99 = min(x for x in found if 100 * sum(y <= x for y in found) >= 99 * len(found))
        expected.append((name, 2019, len(found), sum(x > 0 for x in found), p99, max(found)))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        reports = spark.createDataFrame(rows, "partition int, offset long, ts timestamp_ntz, neighbourhood string")
        assert as_bag(latency_by_name(reports, offsets_in_block=50).collect()) == as_bag(expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
