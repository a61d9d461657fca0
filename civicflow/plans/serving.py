"""Serving-layer reads over the published yearly table and the name lookup.

The web front end of a lambda application asks one neighbourhood at a time:
resolve the name to an area code, then scan that code's yearly rows. Here the
same reads run for whole tables of names or keys at once, as joins. The
yearly table and the lookup are bounded by the number of area codes times
years, so these plans shuffle only a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.keys import key_code, key_year
from civicflow.functions.measures import MEASURES, dash_zero
from civicflow.operators import serving
from civicflow.plans.batch import area_lookup, area_lookup_frame, lookup_table, yearly_counts, yearly_counts_by_source, yearly_counts_frame, yearly_table
from civicflow.sources.tables import TableStore, store_for

# Years a key lookup asks for: the span of the current reporting system's exports.
LOOKUP_YEARS = (2011, 2023)


def area_report_rows(lookup: DataFrame, yearly: DataFrame) -> DataFrame:
    """Year-by-category report per neighbourhood, zero shown as '-', years ascending per name."""
    rows = lookup.join(yearly.withColumn("commarea", key_code("commarea_year")), "commarea", "inner")
    return rows.select(
        F.col("community").alias("neighbourhood"),
        key_year("commarea_year").alias("year"),
        *[dash_zero(m).alias(m) for m in MEASURES],
    ).orderBy("neighbourhood", "year")


def area_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Report for every published neighbourhood name: its area's yearly counts as display text."""
    return area_report_rows(area_lookup_frame(spark, landed_dir), yearly_counts_frame(spark, landed_dir))


def report_for_names(names: DataFrame, lookup: DataFrame, yearly: DataFrame) -> DataFrame:
    """Report for the requested names only (column ``neighbourhood``); unknown names give no rows."""
    wanted = names.select(F.col("neighbourhood").alias("community")).distinct()
    return area_report_rows(lookup.join(wanted, "community", "left_semi"), yearly)


def published_report(store: TableStore, neighbourhood: str | None) -> DataFrame:
    """One neighbourhood's report, read from the published tables: its code by name, then the rows whose key has the code.

    Both reads are filtered before anything is read in full: the lookup opens one bucket, and the yearly table's files
    are searched by the start of the key. An unknown or NULL name has no code and gives no rows.
    """
    yearly = yearly_table(store)
    named = lookup_table(store).lookup(neighbourhood).first()
    rows = yearly.starting_with(f"{named.commarea}_") if named else yearly.read().limit(0)
    return rows.select(
        F.lit(neighbourhood).cast("string").alias("neighbourhood"), key_year("commarea_year").alias("year"),
        *[dash_zero(m).alias(m) for m in MEASURES],
    ).orderBy("year")


def neighbourhood_report(spark: SparkSession, landed_dir: str, neighbourhood: str | None = "OAKHAVEN") -> DataFrame:
    """Answer a request for one neighbourhood, its name given exactly, with its year-by-category report.

    The tables are published by the first request that finds none, and read from then on; a later
    :func:`~civicflow.plans.batch.yearly_counts` brings them up to date.
    """
    store = store_for(spark, landed_dir)
    if yearly_table(store).read() is None:
        yearly_counts(spark, landed_dir)
    if lookup_table(store).read() is None:
        area_lookup(spark, landed_dir)
    return published_report(store, neighbourhood)


def upsert_yearly_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge current-system yearly rows into a stored table of old-system rows.

    The stored table is written first; the merge reads it and writes the
    result to a different location, sorted by key. An update replaces the
    stored row with its key; other stored rows stay.
    """
    store = store_for(spark, landed_dir)
    by_source = yearly_counts_by_source(spark, landed_dir)
    cols = ["commarea_year", *MEASURES]
    stored = store.overwrite(
        by_source.where(F.col("source") == "historical").select(*cols), "upsert/stored", sort_by=["commarea_year"]
    )
    updates = by_source.where(F.col("source") == "current").select(*cols)
    merged = serving.merge_keyed(stored, updates, "commarea_year")
    return store.overwrite(merged, "upsert/merged", sort_by=["commarea_year"])


def requested_keys(lookup: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every published code joined with '_' to each year of the span, as ``commarea_year``."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    return lookup.select("commarea", years).select(
        F.concat(F.col("commarea"), F.lit("_"), F.col("year").cast("string")).alias("commarea_year")
    )


def lookup_yearly_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Yearly rows fetched by exact key for every published code and year of the span."""
    keys = requested_keys(area_lookup_frame(spark, landed_dir), *LOOKUP_YEARS)
    return serving.point_lookup(yearly_counts_frame(spark, landed_dir), keys)


def scan_area_years(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All yearly rows of each published area code, fetched by key prefix."""
    return serving.prefix_scan(yearly_counts_frame(spark, landed_dir), area_lookup_frame(spark, landed_dir))


def list_neighbourhoods(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every published neighbourhood name once, in code-point order."""
    names = area_lookup_frame(spark, landed_dir).select(F.col("community").alias("neighbourhood"))
    return names.orderBy("neighbourhood")


def serving_cells(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The yearly table as (row_key, 'request:measure', value) cells."""
    return serving.rows_to_cells(yearly_counts_frame(spark, landed_dir))


def cells_to_year_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Serving cells folded back into one wide yearly record per row key."""
    return serving.cells_to_rows(serving_cells(spark, landed_dir))


def cells_to_map(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Serving cells folded into one column-to-count map per row key."""
    return serving.cells_to_map(serving_cells(spark, landed_dir))
