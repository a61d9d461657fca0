"""Numbers follow the order without gaps, however the rows are split."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators.numbering import numbered


def test_numbers_are_gapless_and_follow_the_order(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(900)).alias("a"), "id").repartition(7)
    got = sorted(numbered(rows, F.desc("a"), "id").collect(), key=lambda r: r.number)
    assert [r.number for r in got] == list(range(5000))
    assert [(r.a, r.id) for r in got] == sorted(((r.a, r.id) for r in got), key=lambda r: (-r[0], r[1]))


def test_equal_missing_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 1), (3, 1), (3, 1), (None, 2)], "k int, number int")
    assert sorted(r.place for r in numbered(rows, "k", name="place").collect()) == [0, 1, 2, 3]
    assert numbered(rows.limit(0), "k").count() == 0
