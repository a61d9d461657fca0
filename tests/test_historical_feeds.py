"""Typed values of the old system's feeds, alone and brought together. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from table_helpers import as_bag

from civicflow.plans import batch
from civicflow.sources.layouts import HISTORICAL_FEEDS

# Per kind of column: exported text and its value, then text that cannot be read as that kind.
READABLE = {
    "string": (" As sent ", " As sent "),
    "timestamp": ("2018-03-04T05:06:07.089", datetime(2018, 3, 4, 5, 6, 7, 89_000)),
    "tinyint": (" 25.0 ", 25),
    "int": ("60601.9", 60601),
    "double": ("41.5", 41.5),
}
UNREADABLE = {"string": ("", ""), "timestamp": ("soon", None), "tinyint": ("300", None), "int": ("N/A", None), "double": ("north", None)}
COMMON = ["service_request_number", "service_request_type", "status", "creation_date", "completion_date", "community_area", "ward", "zip", "latitude", "longitude"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Every feed with one row twice and one that has no readable value."""
    folder = tmp_path_factory.mktemp("feeds")
    for feed in HISTORICAL_FEEDS:
        rows = [tuple(values[kind][0] for _, kind in feed.columns) for values in (READABLE, READABLE, UNREADABLE)]
        spark.createDataFrame(rows, feed.text_schema).write.parquet(f"{folder}/{feed.name}.parquet")
    return str(folder)


def expected(columns):
    return [tuple(values[kind][1] for _, kind in columns) for values in (READABLE, READABLE, UNREADABLE)]


@pytest.mark.parametrize("feed", HISTORICAL_FEEDS, ids=lambda feed: feed.name)
def test_each_feed_is_typed_with_repeats_kept(spark, landed, feed):
    table = getattr(batch, f"ingest_{feed.name}")(spark, landed)
    assert table.schema == feed.typed_schema
    assert as_bag(table.collect()) == as_bag(expected(feed.columns))


def test_feeds_come_together_in_their_common_columns(spark, landed):
    table = batch.historical_requests_unified(spark, landed)
    assert table.columns == ["feed", *COMMON]
    wanted = []
    for feed in HISTORICAL_FEEDS:
        kinds = dict(feed.columns)
        wanted += [(feed.name, *values) for values in expected([(name, kinds[name]) for name in COMMON])]
    assert as_bag(table.collect()) == as_bag(wanted)
