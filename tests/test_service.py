"""Earlier reports nearby and completion times, on rows made up for the tests and on the landed tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from civicflow.operators.nearby import first_open_reports
from civicflow.operators.service import exact_medians, predicted_hours
from civicflow.plans.requests import unified_requests_frame
from table_helpers import data_dir

START = dt.datetime(2020, 1, 1)
SCHEMA = (
    "source string, request_number string, measure string, status string, created timestamp_ntz, closed timestamp_ntz,"
    "area tinyint, latitude double, longitude double"
)


def metres(a, b) -> float:
    """By the angle between two unit vectors, unlike the code under test."""
    def unit(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 2 * 6_371_000 * math.asin(math.dist(unit(*a), unit(*b)) / 2)


def test_first_reports_equal_brute_force_anywhere_on_earth(spark):
    pick = random.Random(5)
    rows = []
    for i, (lat, lon) in enumerate(c for c in [(41.8, -87.6), (89.9999, 0.0), (89.99, 10.0), (-89.998, 50.0), (10.0, 180.0), (0.0, 0.0)] for _ in range(90)):
        spread = 0.0012
        at = (min(90.0, lat + pick.uniform(-spread, spread)), lon + pick.uniform(-1, 1) * min(180, spread / max(1e-9, math.cos(math.radians(lat)))))
        at = (at[0], at[1] - 360 if at[1] > 180 else at[1]) if i % 3 else (lat, lon)  # a third share one address
        created = START + dt.timedelta(hours=pick.randrange(60))
        closed = pick.choice([None, created + dt.timedelta(hours=pick.randrange(-2, 40))])
        rows.append((pick.choice("ab"), str(i), pick.choice(["potholes", "rodents"]), pick.choice(["Open", "Completed", None]), created, closed, None, *at))
    rows += [("a", "x1", None, "Open", START, None, None, 0.0, 0.0), ("a", "x2", "potholes", "Open", None, None, None, 0.0, 0.0), ("a", "x3", "potholes", "Open", START, None, None, None, 0.0)]
    expected = {}
    for r in rows[:-3]:
        earlier = [
            (e[4], e[0], e[1]) for e in rows[:-3]
            if e[2] == r[2] and e[4] < r[4] and (e[5] > r[4] if e[5] else e[3] == "Open") and metres(e[7:], r[7:]) <= 100
        ]
        if earlier:
            expected[r[0], r[1]] = min(earlier)
    got = first_open_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.source, r.request_number): (r.first_created, r.first_source, r.first_request_number) for r in got} == expected
    assert len(got) == len(expected) > 200


def test_requests_in_a_dense_place_are_not_written_out_in_pairs(spark):
    n = 1500  # made up, all of them within 100 metres and each at its own place
    rows = [("a", f"{i:04}", "potholes", "Open", START + dt.timedelta(hours=i), None, None, 41.8 + i * 1e-7, -87.6) for i in range(n)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = first_open_reports(spark.createDataFrame(rows, SCHEMA))
        got = found.collect()
        left, shuffled = [found._jdf.queryExecution().executedPlan()], 0
        while left:
            node = left.pop()
            written = node.metrics().get("shuffleRecordsWritten")
            shuffled += written.get().value() if written.isDefined() else 0
            left += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(got) == n - 1 and {r.first_request_number for r in got} == {"0000"}
    assert 0 < shuffled < 20 * n


def test_medians_are_exact(spark):
    pick = random.Random(6)
    rows = [(k, pick.choice([pick.randrange(10**11), 7 * 3_600_000_000])) for k in "abc" for _ in range(pick.randrange(1, 200))] + [("d", None)]
    got = {r.k: r.median for r in exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()}
    values = {k: sorted(v for j, v in rows if j == k) for k in "abc"}
    assert got == {k: v[(len(v) - 1) // 2] for k, v in values.items()}


def test_predictions_know_nothing_of_the_outcome_and_err_about_as_little_as_plain_medians(spark):
    requests = unified_requests_frame(spark, data_dir("sf0.01"))
    cutoff = dt.datetime(2018, 1, 1)
    got = predicted_hours(requests, cutoff).toPandas().set_index(["source", "request_number"]).sort_index()
    assert len(got) > 1000 and got["predicted_hours"].ge(0).all()
    new = F.col("created") >= F.lit(cutoff)
    later = requests.withColumns({"status": F.when(new, "Open").otherwise(F.col("status")), "closed": F.when(~new, F.col("closed"))})
    again = predicted_hours(later, cutoff).toPandas().set_index(["source", "request_number"]).sort_index()
    assert again["predicted_hours"].equals(got["predicted_hours"]) and again["actual_hours"].isna().all()

    known = requests.toPandas()
    known = known[known["measure"].notna() & (known["created"] < cutoff) & (known["closed"] < cutoff) & (known["closed"] >= known["created"])]
    hours = (known["closed"] - known["created"]).dt.total_seconds() / 3600
    medians = hours.groupby([known["source"], known["measure"]]).median().rename("plain")
    ended = got[got["actual_hours"].notna()].reset_index().merge(medians.reset_index(), on=["source", "measure"])
    error = lambda column: (ended[column] - ended["actual_hours"]).abs().mean()
    assert error("predicted_hours") <= 1.02 * error("plain")


def test_without_known_requests_predictions_are_zero(spark):
    rows = [("a", "1", "potholes", "Open", START, None, None, None, None), ("a", "2", None, "Open", START, None, None, None, None)]
    got = predicted_hours(spark.createDataFrame(rows, SCHEMA), START).collect()
    assert [(r.request_number, r.actual_hours, r.predicted_hours) for r in got] == [("1", None, 0.0)]
