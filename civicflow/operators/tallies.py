"""Yearly counts per area across the old and the new reporting systems.

The six old-system feeds and the current feed all count rows per
(area, year). Instead of aggregating each feed and joining six aggregates,
every feed contributes a narrow row ``(area, year, source, label)``; the
union of those rows is grouped **once** with one conditional count per feed
and per current label. The map side of that single shuffle pre-aggregates
each task's rows down to at most one row per (area, year), so the shuffle
carries a few thousand rows however large the feeds are, and a hot area
(one area holds a tenth of all requests) costs nothing extra.

From that one table of tallies every published form is a projection:

* the historical rollup (inner: the area-year has rows in all six feeds;
  outer: in any feed, missing feeds counting 0),
* the current category counts (non-legacy rows, exact labels),
* the combined yearly counts, and the per-feed counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.keys import compose_key, plain_code
from civicflow.functions.measures import CURRENT_LABELS, MEASURES
from civicflow.functions.parsing import year_of
from civicflow.sources.layouts import FEED_MEASURE, HISTORICAL_FEEDS

FEED_NAMES = tuple(feed.name for feed in HISTORICAL_FEEDS)
# Columns the tallies read from each input.
FEED_COLUMNS = ["community_area", "creation_date"]
CURRENT_COLUMNS = ["sr_type", "created_date", "legacy_record", "community_area"]
CURRENT_SOURCE = len(FEED_NAMES)


def _feed_col(name: str) -> str:
    return f"n_{name}"


def _current_col(measure: str) -> str:
    return f"current_{measure}"


def current_label(sr_type: Column | str) -> Column:
    """Index of the measure whose exact label ``sr_type`` is, else NULL."""
    c = F.col(sr_type) if isinstance(sr_type, str) else sr_type
    expr = None
    for i, measure in enumerate(MEASURES):
        cond = c == F.lit(CURRENT_LABELS[measure])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("tinyint")


def feed_rows(typed: DataFrame, feed: str) -> DataFrame:
    """Narrow (area, year, source, label) rows of one typed old-system feed."""
    return typed.select(
        F.col("community_area").alias("area"),
        year_of("creation_date").alias("year"),
        F.lit(FEED_NAMES.index(feed)).cast("tinyint").alias("source"),
        F.lit(None).cast("tinyint").alias("label"),
    )


def current_rows(typed: DataFrame) -> DataFrame:
    """Narrow rows of the typed current feed, keeping non-legacy rows only.

    A legacy flag that is NULL or unreadable drops the row, as does true:
    migrated rows are already counted by the old-system feeds.
    """
    return typed.where(F.col("legacy_record") == F.lit(False)).select(
        F.col("community_area").alias("area"),
        year_of("created_date").alias("year"),
        F.lit(CURRENT_SOURCE).cast("tinyint").alias("source"),
        current_label("sr_type").alias("label"),
    )


def area_year_tallies(current: DataFrame | None, feeds: dict[str, DataFrame]) -> DataFrame:
    """Count rows per (area, year): one column per old-system feed and per current label.

    ``current`` is the typed current feed (or None); ``feeds`` maps old-system
    feed names to typed feeds. Rows with a NULL area or year are dropped, and
    repeated rows all count. Output columns: area, year, ``n_<feed>`` for each
    feed, ``current_rows``, and ``current_<measure>`` for each measure.
    """
    parts = [feed_rows(df, name) for name, df in feeds.items()]
    if current is not None:
        parts.append(current_rows(current))
    rows = reduce(DataFrame.unionByName, parts)
    src = F.col("source")
    aggs = [F.count_if(src == F.lit(FEED_NAMES.index(name))).alias(_feed_col(name)) for name in FEED_NAMES]
    aggs.append(F.count_if(src == F.lit(CURRENT_SOURCE)).alias("current_rows"))
    aggs += [
        F.count_if((src == F.lit(CURRENT_SOURCE)) & (F.col("label") == F.lit(i))).alias(_current_col(m))
        for i, m in enumerate(MEASURES)
    ]
    return (
        rows.where(F.col("area").isNotNull() & F.col("year").isNotNull())
        .groupBy("area", "year")
        .agg(*aggs)
    )


def _historical_present(how: str) -> Column:
    counts = [F.col(_feed_col(name)) > 0 for name in FEED_NAMES]
    if how == "inner":
        return reduce(lambda a, b: a & b, counts)
    if how == "outer":
        return reduce(lambda a, b: a | b, counts)
    raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")


def _historical_measure(measure: str) -> Column:
    return reduce(
        lambda a, b: a + b,
        [F.col(_feed_col(feed)) for feed in FEED_NAMES if FEED_MEASURE[feed] == measure],
    )


def historical_counts(tallies: DataFrame, how: str = "inner") -> DataFrame:
    """Old-system counts per (area, year): (area, year, five measures).

    ``how='inner'`` keeps area-years with rows in all six feeds, as an inner
    join of the six per-feed counts would; ``how='outer'`` keeps those with
    rows in any feed, a missing feed counting 0. Street lights add the
    all-out and the one-out feeds.
    """
    return tallies.where(_historical_present(how)).select(
        "area", "year", *[_historical_measure(m).alias(m) for m in MEASURES]
    )


def current_counts(tallies: DataFrame) -> DataFrame:
    """New-system counts per (area, year); groups holding only other types keep zeros."""
    return tallies.where(F.col("current_rows") > 0).select(
        "area", "year", *[F.col(_current_col(m)).alias(m) for m in MEASURES]
    )


def combined_counts(tallies: DataFrame, how: str = "inner") -> DataFrame:
    """Both systems added per (area, year); the old system's part follows ``how``."""
    present = _historical_present(how)
    return tallies.where((F.col("current_rows") > 0) | present).select(
        "area",
        "year",
        *[
            (F.col(_current_col(m)) + F.when(present, _historical_measure(m)).otherwise(F.lit(0))).alias(m)
            for m in MEASURES
        ],
    )


def feed_counts(tallies: DataFrame) -> DataFrame:
    """Rows per (feed, area, year) for each old-system feed, before alignment."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("feed"), F.col(_feed_col(name)).alias("requests")) for name in FEED_NAMES])
    )
    return (
        tallies.select("area", "year", stacked.alias("c"))
        .select(F.col("c.feed").alias("feed"), "area", "year", F.col("c.requests").alias("requests"))
        .where(F.col("requests") > 0)
    )


def by_commarea(counts: DataFrame) -> DataFrame:
    """(commarea, year, measures) with the area as plain, unpadded text."""
    return counts.select(plain_code("area").alias("commarea"), F.col("year").cast("int").alias("year"), *MEASURES)


def by_key(counts: DataFrame) -> DataFrame:
    """(commarea_year, measures) keyed ``AA_YYYY``."""
    return counts.select(compose_key("area", "year").alias("commarea_year"), *MEASURES)


def by_source(tallies: DataFrame) -> DataFrame:
    """Each area-year's measures once per reporting system that has it: (commarea_year, source, measures)."""
    hist = F.struct(
        F.lit("historical").alias("source"),
        _historical_present("inner").alias("keep"),
        *[_historical_measure(m).alias(m) for m in MEASURES],
    )
    cur = F.struct(
        F.lit("current").alias("source"),
        (F.col("current_rows") > 0).alias("keep"),
        *[F.col(_current_col(m)).alias(m) for m in MEASURES],
    )
    # One pass over the tallies: each row fans out to at most two source rows.
    return (
        tallies.select(compose_key("area", "year").alias("commarea_year"), F.explode(F.array(hist, cur)).alias("s"))
        .where(F.col("s.keep"))
        .select("commarea_year", "s.source", *[F.col(f"s.{m}").alias(m) for m in MEASURES])
    )
