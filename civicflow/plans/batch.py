"""Batch layer jobs: typed base tables, yearly rollups and published serving tables.

Every public job here takes ``(spark, landed_dir)``: the folder holding the
landed exports. Jobs that publish or replace tables write them to the
:class:`~civicflow.sources.tables.TableStore` of that folder (see
``store_for``); :func:`build_batch_layer` takes the store and table names
explicitly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.keys import plain_code
from civicflow.functions.measures import MEASURES
from civicflow.functions.parsing import read_area
from civicflow.operators import dimensions, tallies
from civicflow.operators.quality import quality_counts
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.layouts import ALL_LAYOUTS, HISTORICAL_FEEDS, LAYOUTS
from civicflow.sources.tables import KeyedTable, TableStore, store_for

YEARLY_COLUMNS = ["commarea_year", *MEASURES]
# Columns of the area dimension that lookups read.
AREA_COLUMNS = ["area_number", "community"]


# ---------------------------------------------------------------- ingest


def ingest_export(
    spark: SparkSession, landed_dir: str, name: str, store: TableStore | None = None, preview: bool = True,
    fmt: str = "parquet", prefix: str = "base/",
) -> DataFrame:
    """Type one landed export and replace its typed base table; return the written table.

    Columns are bound by export position to the declared names, typed by the
    reading rules, and written in a columnar format. A five-row preview of the
    written table is shown, as a quick look for whoever runs the load. ``fmt``
    is ``csv`` for exports as the portal delivers them (``<name>.csv``).
    """
    store = store or store_for(spark, landed_dir)
    typed = LandedInputs(spark, landed_dir, fmt).typed(name)
    written = store.overwrite(typed, prefix + name)
    if preview:
        first_rows(written).show(truncate=40)
    return written


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look after a load; sort first when the rows must be fixed."""
    return df.limit(n)


def ingest_current_requests(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed current-system requests (37 columns), written as a base table."""
    return ingest_export(spark, landed_dir, "service_requests")


def ingest_hist_street_lights_all(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system all-out street light requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_street_lights_all")


def ingest_hist_street_lights_one(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system one-out street light requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_street_lights_one")


def ingest_hist_sanitation_code(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system sanitation code requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_sanitation_code")


def ingest_hist_graffiti(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system graffiti requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_graffiti")


def ingest_hist_potholes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system pothole requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_potholes")


def ingest_hist_rodent(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed old-system rodent requests, written as a base table."""
    return ingest_export(spark, landed_dir, "hist_rodent")


def ingest_community_areas(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Typed area dimension, repeats and conflicting names kept, written as a base table."""
    return ingest_export(spark, landed_dir, "community_areas")


def load_exports(spark: SparkSession, exports_dir: str, store: TableStore, fmt: str = "csv") -> DataFrame:
    """Load all eight exports as the portal delivers them into their typed base tables.

    Returns the rows of the seven request tables in their common columns, repeats kept.
    """
    typed = {layout.name: ingest_export(spark, exports_dir, layout.name, store, fmt=fmt) for layout in ALL_LAYOUTS}
    parts = []
    for layout in (LAYOUTS["service_requests"], *HISTORICAL_FEEDS):
        current = layout.name == "service_requests"
        parts.append(typed[layout.name].select(
            F.lit(layout.name).alias("source"),
            F.col(layout.number_column).alias("request_number"),
            F.col("sr_type" if current else "service_request_type").alias("request_type"),
            "status",
            F.col(layout.date_column).alias("created"),
            F.col("closed_date" if current else "completion_date").alias("closed"),
            F.col(layout.area_column).alias("area"),
            "ward", "latitude", "longitude", "location",
        ))
    return reduce(DataFrame.unionByName, parts)


def ingest_quality_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Missing and unreadable values per typed column of the eight landed exports.

    One scan and one global aggregate per export; the eight small results are
    stacked.
    """
    inputs = LandedInputs(spark, landed_dir)
    parts = [quality_counts(inputs.text(layout.name), layout) for layout in ALL_LAYOUTS]
    return reduce(DataFrame.unionByName, parts)


def historical_requests_unified(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The six old-system feeds in one typed table of their common columns; replaces the table."""
    inputs = LandedInputs(spark, landed_dir)
    cols = [
        "service_request_number",
        "service_request_type",
        "status",
        "creation_date",
        "completion_date",
        "community_area",
        "ward",
        "zip",
        "latitude",
        "longitude",
    ]
    parts = [inputs.typed(feed.name, cols).select(F.lit(feed.name).alias("feed"), *cols) for feed in HISTORICAL_FEEDS]
    unified = reduce(DataFrame.unionByName, parts)
    return store_for(spark, landed_dir).overwrite(unified, "historical_requests_unified")


# ---------------------------------------------------------------- rollups


def _tallies(spark: SparkSession, landed_dir: str, current: bool = True) -> DataFrame:
    inputs = LandedInputs(spark, landed_dir)
    cur = inputs.current(tallies.CURRENT_COLUMNS) if current else None
    return tallies.area_year_tallies(cur, inputs.feeds(tallies.FEED_COLUMNS))


def historical_rollup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Old-system yearly counts per area, for area-years that all six feeds cover.

    Writes the consolidated historical counts table, replacing its contents.
    """
    counts = tallies.by_commarea(tallies.historical_counts(_tallies(spark, landed_dir, current=False), "inner"))
    return store_for(spark, landed_dir).overwrite(counts, "historical_counts", sort_by=["commarea", "year"])


def historical_rollup_outer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Old-system yearly counts per area for area-years any feed covers, missing feeds as 0."""
    return tallies.by_commarea(tallies.historical_counts(_tallies(spark, landed_dir, current=False), "outer"))


def feed_counts_by_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows per old-system feed, area and year, before the feeds are aligned."""
    counts = tallies.feed_counts(_tallies(spark, landed_dir, current=False))
    return counts.select("feed", plain_code("area").alias("commarea"), F.col("year").cast("int"), "requests")


def current_category_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """New-system counts of the five labels per area and year, legacy rows excluded."""
    inputs = LandedInputs(spark, landed_dir)
    current = inputs.current(tallies.CURRENT_COLUMNS)
    return tallies.by_commarea(tallies.current_counts(tallies.area_year_tallies(current, {})))


def yearly_counts_by_source(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each area-year's measures per reporting system, before the two are added."""
    return tallies.by_source(_tallies(spark, landed_dir))


def yearly_counts_frame(spark: SparkSession, landed_dir: str, how: str = "inner") -> DataFrame:
    """Both systems' yearly counts keyed ``AA_YYYY``, without publishing."""
    return tallies.by_key(tallies.combined_counts(_tallies(spark, landed_dir), how))


def yearly_table(store: TableStore, name: str = "serving/yearly_counts") -> KeyedTable:
    """A published table with one row per ``AA_YYYY``."""
    return store.keyed(name, "commarea_year")


def yearly_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Flagship: yearly counts per area across both systems, published as a keyed table.

    Publishing replaces the stored row of each key and keeps other stored
    keys. Returns the published rows.
    """
    rows = yearly_counts_frame(spark, landed_dir)
    return yearly_table(store_for(spark, landed_dir)).publish(rows)


def yearly_counts_outer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Yearly counts where an area-year missing from one old-system feed keeps the others' counts."""
    return yearly_counts_frame(spark, landed_dir, how="outer")


def yearly_counters(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The yearly counts published as a separate keyed table of counters.

    Streamed increments are kept in their own table and added on read, so a
    rebuild here never erases them.
    """
    rows = yearly_counts_frame(spark, landed_dir)
    return yearly_table(store_for(spark, landed_dir), "serving/yearly_counters").publish(rows)


# ---------------------------------------------------------------- dimensions


def lookup_table(store: TableStore, name: str = "serving/neighbourhoods") -> KeyedTable:
    """A published table with the area code of each neighbourhood name."""
    return store.keyed(name, "community")


def area_lookup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Name-to-code lookup, published as a keyed table by name."""
    lookup = dimensions.area_lookup(LandedInputs(spark, landed_dir).areas(AREA_COLUMNS))
    return lookup_table(store_for(spark, landed_dir)).publish(lookup)


def area_lookup_frame(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Name-to-code lookup, without publishing."""
    return dimensions.area_lookup(LandedInputs(spark, landed_dir).areas(AREA_COLUMNS))


def area_code_conflicts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Names the dimension lists under several codes, and the code the lookup publishes."""
    return dimensions.area_code_conflicts(LandedInputs(spark, landed_dir).areas(AREA_COLUMNS))


def census_sums_by_area(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Census income and population per area code, the missing-value sentinel as 0."""
    return dimensions.census_sums(LandedInputs(spark, landed_dir).census())


def income_by_area(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-capita income per named area, lowest first; replaces the area income table."""
    inputs = LandedInputs(spark, landed_dir)
    rows = dimensions.order_by_ratio(dimensions.income_by_area(inputs.census(), inputs.areas(AREA_COLUMNS)))
    store_for(spark, landed_dir).overwrite(rows, "area_income")
    return rows


def unknown_area_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows per source table whose readable area code is not in the area dimension.

    Each table is reduced to (area, rows) by a partial aggregation before
    anything is compared, so the comparison sees a few hundred rows.
    """
    inputs = LandedInputs(spark, landed_dir)
    parts = []
    for layout in (LAYOUTS["service_requests"], *HISTORICAL_FEEDS):
        area = read_area(layout.area_column).cast("bigint").alias("area")
        parts.append(inputs.text(layout.name).select(F.lit(layout.name).alias("table_name"), area))
    parts.append(inputs.census().select(F.lit("census_blocks").alias("table_name"), F.col("commarea").alias("area")))
    counted = (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("area").isNotNull())
        .groupBy("table_name", "area")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = (
        inputs.areas(AREA_COLUMNS)
        .where(F.col("area_number").isNotNull())
        .select(F.col("area_number").cast("bigint").alias("area"))
        .distinct()
    )
    return counted.join(known, "area", "left_anti").select("table_name", "area", "rows")


# ---------------------------------------------------------------- whole layer


@dataclass(frozen=True)
class BatchTables:
    """Table names written by :func:`build_batch_layer`."""

    base_prefix: str = "base/"
    tallies: str = "area_year_tallies"
    historical: str = "historical_counts"
    yearly: str = "serving/yearly_counts"
    counters: str = "serving/yearly_counters"
    lookup: str = "serving/neighbourhoods"
    income: str = "area_income"


def _run_together(tasks: dict, workers: int) -> dict:
    """Run independent Spark jobs from a few threads so they share the executors; results by name.

    An error in any job is raised here, after the others finish.
    """
    if workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def build_batch_layer(
    spark: SparkSession,
    landed_dir: str,
    store: TableStore,
    names: BatchTables = BatchTables(),
    census_path: str | None = None,
    concurrent_jobs: int = 4,
    fmt: str = "parquet",
) -> DataFrame:
    """Rebuild the batch layer from landed exports to serving tables; return the yearly counts.

    In dependency order: the eight typed base tables, the area-year tallies
    (one scan of the typed tables, one shuffle), then the consolidated
    historical counts, the keyed yearly table and counter table, the name
    lookup and the area income table. Every later step reads the typed tables
    this run wrote. Steps that do not depend on each other are submitted as
    up to ``concurrent_jobs`` simultaneous Spark jobs. Running it twice on
    unchanged inputs writes the same tables. ``fmt`` is the exports' format, as
    in :func:`ingest_export`.
    """
    landed = LandedInputs(spark, landed_dir)

    def load(layout_name: str):
        return lambda: ingest_export(spark, landed_dir, layout_name, store, fmt=fmt, prefix=names.base_prefix)

    typed = _run_together({layout.name: load(layout.name) for layout in ALL_LAYOUTS}, concurrent_jobs)
    feeds = {feed.name: typed[feed.name] for feed in HISTORICAL_FEEDS}
    tally = store.overwrite(tallies.area_year_tallies(typed["service_requests"], feeds), names.tallies)
    yearly = tallies.by_key(tallies.combined_counts(tally, "inner"))
    census = spark.read.parquet(census_path) if census_path else landed.census()
    areas = typed["community_areas"]

    outputs = _run_together(
        {
            "historical": lambda: store.overwrite(
                tallies.by_commarea(tallies.historical_counts(tally, "inner")),
                names.historical,
                sort_by=["commarea", "year"],
            ),
            "yearly": lambda: yearly_table(store, names.yearly).publish(yearly),
            "counters": lambda: yearly_table(store, names.counters).publish(yearly),
            "lookup": lambda: lookup_table(store, names.lookup).publish(dimensions.area_lookup(areas)),
            "income": lambda: store.overwrite(
                dimensions.order_by_ratio(dimensions.income_by_area(census, areas)), names.income
            ),
        },
        concurrent_jobs,
    )
    return outputs["yearly"]


def batch_layer_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rebuild the whole batch layer of a landed folder into its table store."""
    return build_batch_layer(spark, landed_dir, store_for(spark, landed_dir))
