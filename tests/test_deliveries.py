"""Deliveries against counts taken in plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from table_helpers import as_bag, data_dir

from civicflow.functions.measures import CURRENT_LABELS
from civicflow.plans.deliveries import apply_delivery, one_row_each
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.tables import TableStore


def counts_of(rows) -> Counter:
    names = {label: name for name, label in CURRENT_LABELS.items()}
    return Counter(
        (f"{r.community_area:02d}_{r.created_date.year}", names[r.sr_type])
        for r in rows if r.legacy_record is False and r.sr_type in names and r.community_area is not None and r.created_date is not None
    )


def test_a_delivery_changes_the_counts_of_its_requests(spark, tmp_path):
    rows = LandedInputs(spark, data_dir("sf0.001")).current()
    # Made-up changes: every third request moves to another area, every seventh becomes another kind.
    n = F.xxhash64("sr_number")
    moved = rows.filter(n % 3 == 0).withColumn("community_area", F.lit(5).cast("tinyint"))
    moved = moved.withColumn("sr_type", F.when(n % 7 == 0, "Graffiti Removal Request").otherwise(F.col("sr_type")))
    moved = moved.withColumn("last_modified_date", F.col("created_date"))  # older than what is stored
    store = TableStore(spark, str(tmp_path / "store"))

    def latest(df):  # rows that tie are exact repeats in these columns, so any will do
        best = {}
        for r in df.collect():
            best[r.sr_number] = max(best.get(r.sr_number, r), r, key=lambda x: (x.last_modified_date is not None, x.last_modified_date or x.created_date))
        return best

    first, second = latest(rows), latest(moved)
    before, after = counts_of(first.values()), counts_of((first | second).values())
    assert {(r[0], r[1]): r.after_count for r in apply_delivery(store, rows).collect()} == dict(before)
    changed = as_bag(apply_delivery(store, moved).collect())
    assert changed == as_bag([(*k, before[k], after[k]) for k in before | after if before[k] != after[k]]) != []
    assert apply_delivery(store, moved).count() == 0
    assert apply_delivery(store, moved.limit(0)).count() == 0


def test_one_row_each_takes_the_latest_and_the_greatest_of_ties(spark):
    day = lambda n: datetime(2023, 1, n)
    rows = [
        ("A", day(1), "z", 9), ("A", day(2), "b", None), ("A", day(2), "a", 1), ("A", None, "zz", 99),
        ("B", None, None, 1), ("B", None, "x", None), ("B", None, "x", None),
        ("C", day(1), None, None), ("C", None, "y", 5),
        (None, day(1), "m", 1), (None, day(3), "k", 2),
    ]
    requests = spark.createDataFrame(rows, "sr_number string, last_modified_date timestamp_ntz, status string, ward int")
    assert as_bag(one_row_each(requests).collect()) == as_bag([("A", day(2), "b", 1), ("B", None, "x", 1), ("C", day(1), None, None), (None, day(3), "k", 2)])
    assert one_row_each(requests.limit(0)).count() == 0
    # Older rows are dropped before the only shuffle, which carries one last_modified_date per row.
    plan = one_row_each(requests)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in below and "struct" not in below
