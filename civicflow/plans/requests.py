"""Jobs at the level of single requests, across the old and the new reporting system."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.measures import CURRENT_LABELS, MEASURES
from civicflow.operators import dimensions, service, tallies
from civicflow.operators.boundaries import area_at
from civicflow.operators.nearby import first_open_reports
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.staging import staged
from civicflow.sources.layouts import FEED_MEASURE, HISTORICAL_FEEDS, LAYOUTS
from civicflow.sources.tables import store_for

_SHARED = ["status", "created", "closed", "area", "ward", "latitude", "longitude"]
_OLD = ["status", "creation_date", "completion_date", "community_area", "ward", "latitude", "longitude"]
_NEW = ["status", "created_date", "closed_date", "community_area", "ward", "latitude", "longitude"]
UNIFIED_COLUMNS = ["source", "request_number", "measure", *_SHARED, "migrated_copies"]


def _old_requests(inputs: LandedInputs) -> DataFrame:
    """Old-system requests, each number once per feed (its repeats are copies)."""
    parts = []
    for name, feed in inputs.feeds(["service_request_number", *_OLD]).items():
        renamed = [F.col(c).alias(to) for c, to in zip(_OLD, _SHARED)]
        parts.append(feed.select(
            F.lit(name).alias("source"), F.col("service_request_number").alias("request_number"),
            F.lit(FEED_MEASURE[name]).alias("measure"), *renamed,
        ))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["source", "request_number"])


def _current_requests(inputs: LandedInputs) -> DataFrame:
    """Current requests, each number once, from its latest version.

    The greatest (version, value) pair of a column holds its greatest value among the latest rows, so rows that tie
    need no second pass.
    """
    rows = inputs.current(["sr_number", "sr_type", "last_modified_date", *_NEW])
    latest = [
        F.max(F.struct("last_modified_date", F.col(c).alias("value")))["value"].alias(to)
        for c, to in zip(["sr_type", *_NEW], ["sr_type", *_SHARED])
    ]
    measure = F.coalesce(*[F.when(F.col("sr_type") == label, F.lit(name)) for name, label in CURRENT_LABELS.items()])
    return rows.groupBy(F.col("sr_number").alias("request_number")).agg(*latest).select(
        F.lit("service_requests").alias("source"), "request_number", measure.alias("measure"), *_SHARED
    )


def unified_requests_frame(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every request of both systems once, without writing it."""
    inputs = LandedInputs(spark, landed_dir)
    links = inputs.current(["sr_number", "legacy_record", "legacy_sr_number"]).filter("legacy_record").select(
        "sr_number", F.trim("legacy_sr_number").alias("request_number")
    ).filter("request_number is not null").distinct()
    numbers = reduce(DataFrame.unionByName, [f.select("service_request_number") for f in inputs.feeds(["service_request_number"]).values()])
    migrated = links.join(numbers.withColumnRenamed("service_request_number", "request_number"), "request_number", "left_semi")
    copies = links.groupBy("request_number").agg(F.count("*").alias("migrated_copies"))
    old = _old_requests(inputs).join(copies, "request_number", "left").withColumn("migrated_copies", F.coalesce("migrated_copies", F.lit(0).cast("long")))
    gone = migrated.select(F.col("sr_number").alias("request_number"))
    new = _current_requests(inputs).join(gone, "request_number", "left_anti").withColumn("migrated_copies", F.lit(0).cast("long"))
    return old.select(*UNIFIED_COLUMNS).unionByName(new.select(*UNIFIED_COLUMNS))


def unified_requests(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One table of requests across both systems, without re-exports, repeats and migrated copies; replaces the table."""
    return store_for(spark, landed_dir).overwrite(unified_requests_frame(spark, landed_dir), "unified_requests")


def backlog_by_month(requests: DataFrame) -> DataFrame:
    """Per area, measure and month: requests opened, and requests still open at the month's end.

    ``requests`` has the columns of :func:`unified_requests`. Each is counted into the months in which it opened and
    ended before anything is spread over the calendar, so the running sums see one row per area, measure and month.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    used = requests.filter("measure is not null and area is not null and created is not null").filter(
        F.col("closed").isNotNull() | F.col("status").startswith("Open")
    ).select("area", "measure", month("created").alias("opened_in"), month("closed").alias("closed_in"))
    both = F.array(
        F.struct(F.col("opened_in").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.when(F.col("closed_in").isNotNull(), F.greatest("opened_in", "closed_in")).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("ended")),
    )
    moves = used.select("area", "measure", F.inline(both)).filter("month is not null")
    moves = moves.groupBy("area", "measure", "month").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    last = used.agg(F.max("opened_in")).first()[0]
    months = used.groupBy("area", "measure").agg(F.min("opened_in").alias("first")).select(
        "area", "measure", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy("area", "measure").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(moves, ["area", "measure", "month"], "left").fillna(0, ["opened", "ended"])
    return filled.select("area", "measure", "month", "opened", F.sum(F.col("opened") - F.col("ended")).over(so_far).alias("open_at_end"))


def open_requests_by_month(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The backlog of each area and measure at the end of every month, across both systems."""
    return backlog_by_month(unified_requests(spark, landed_dir))


def yearly_counts_by_ward(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Yearly counts per ward across both systems, published as a keyed table; a request needs no area to count."""
    inputs = LandedInputs(spark, landed_dir)

    def by_ward(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("ward", "community_area")

    current = by_ward(inputs.current(["sr_type", "created_date", "legacy_record", "ward"]))
    feeds = {name: by_ward(feed) for name, feed in inputs.feeds(["ward", "creation_date"]).items()}
    counts = tallies.by_key(tallies.combined_counts(tallies.area_year_tallies(current, feeds)))
    rows = counts.select(F.col("commarea_year").alias("ward_year"), *MEASURES)
    return store_for(spark, landed_dir).keyed("serving/yearly_counts_by_ward", "ward_year").publish(rows)


def locate_missing_areas(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Requests without a valid area code, repeats kept, with the area that their coordinates lie in."""
    inputs = LandedInputs(spark, landed_dir)
    areas = inputs.areas(["area_number", "geom"])
    known = areas.filter("area_number is not null").select(F.col("area_number").alias("community_area")).distinct()
    parts = []
    for layout in (LAYOUTS["service_requests"], *HISTORICAL_FEEDS):
        name, number = layout.name, layout.number_column
        rows = inputs.typed(name, [number, "community_area", "latitude", "longitude"])
        parts.append(rows.select(F.lit(name).alias("source"), F.col(number).alias("request_number"), "community_area", "latitude", "longitude"))
    lost = reduce(DataFrame.unionByName, parts).join(known, "community_area", "left_anti")
    return lost.select("source", "request_number", "latitude", "longitude", area_at(areas, "longitude", "latitude").alias("located_area"))


def already_reported_nearby(spark: SparkSession, landed_dir: str, metres: float = 100.0) -> DataFrame:
    """Requests for a problem that was already reported close by and still open, with the first report of it."""
    return first_open_reports(staged(unified_requests_frame(spark, landed_dir)), metres)


def service_by_income(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How much the poorer and richer fifths of all areas ask for, and how long the city takes to deliver."""
    inputs = LandedInputs(spark, landed_dir)
    fifths = service.income_fifths(dimensions.census_sums(inputs.census()), inputs.areas(["area_number"]))
    return service.service_by_fifth(staged(unified_requests_frame(spark, landed_dir).select("measure", "area", "created", "closed")), fifths)


def predict_completion_time(spark: SparkSession, landed_dir: str, cutoff: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Hours until each request created from ``cutoff`` on is closed, as learned from requests closed before."""
    return service.predicted_hours(staged(unified_requests_frame(spark, landed_dir)), cutoff)


def yearly_counts_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows of every request table by year and by what becomes of them in the yearly counts.

    Tables are reduced to counts before anything is compared. Outcomes in order of precedence: ``legacy`` and
    ``no_legacy_flag`` (current table), ``no_area``, ``no_year``, ``not_in_all_feeds`` (old tables), ``label_variant``
    and ``other_type`` (current table), ``counted``.
    """
    inputs = LandedInputs(spark, landed_dir)
    lost = F.when(F.col("area").isNull(), "no_area").when(F.col("year").isNull(), "no_year")

    labels = list(CURRENT_LABELS.values())
    ascii_only = F.translate(F.trim("sr_type"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kind = F.when(F.col("sr_type").isin(labels), "counted").when(ascii_only.isin([x.lower() for x in labels]), "label_variant").otherwise("other_type")
    current = inputs.current(["sr_type", "created_date", "community_area", "legacy_record"]).select(
        F.lit("service_requests").alias("source"), F.col("community_area").alias("area"), F.year("created_date").alias("year"), "legacy_record", kind.alias("kind")
    )
    state = F.when(F.col("legacy_record"), "legacy").when(F.col("legacy_record").isNull(), "no_legacy_flag")
    current = current.select("source", F.coalesce(state, lost, "kind").alias("outcome"), "year").groupBy("source", "outcome", "year").agg(F.count("*").alias("requests"))

    feeds = [
        feed.select(F.lit(name).alias("source"), F.col("community_area").alias("area"), F.year("creation_date").alias("year"))
        for name, feed in inputs.feeds(["community_area", "creation_date"]).items()
    ]
    rows = reduce(DataFrame.unionByName, feeds).groupBy("source", "area", "year").agg(F.count("*").alias("n"))
    present = F.count("*").over(Window.partitionBy("area", "year"))
    old = rows.withColumn("outcome", F.coalesce(lost, F.when(present < len(feeds), "not_in_all_feeds"), F.lit("counted")))
    return current.unionByName(old.groupBy("source", "outcome", "year").agg(F.sum("n").alias("requests")))
