"""Analyses over the yearly series and the typed current feed.

The yearly series has one row per (area code, year), so it is bounded by the
key domain (a few hundred codes times the years covered), however large the
feeds grow; windows and joins over it are cheap. Analyses over the current
feed itself (versions, chains, resolution times, distinct requests, legacy
links) aggregate before they shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.keys import key_code, key_year, plain_code
from civicflow.functions.measures import MEASURES
from civicflow.functions.parsing import read_flag, read_timestamp, year_of
from civicflow.operators import chains, dimensions
from civicflow.plans.batch import yearly_counts_frame
from civicflow.plans.inputs import LandedInputs
from civicflow.sources.layouts import HISTORICAL_FEEDS
from civicflow.sources.tables import KeyedTable, TableStore, store_for

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error is at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _with_code_and_year(yearly: DataFrame) -> DataFrame:
    return yearly.select(
        key_code("commarea_year").alias("commarea"), key_year("commarea_year").alias("year"), "commarea_year", *MEASURES
    )


# ---------------------------------------------------------------- yearly series


def citywide_totals(yearly: DataFrame) -> DataFrame:
    """Per year: keys of that year and each measure summed over them."""
    return (
        yearly.groupBy(key_year("commarea_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("areas"), *[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    )


def citywide_yearly_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Citywide yearly totals of the five measures across both reporting systems."""
    return citywide_totals(yearly_counts_frame(spark, landed_dir))


def top_areas(yearly: DataFrame, top: int = 3) -> DataFrame:
    """Per (year, measure): areas ranked by count, ties sharing a rank, rank <= ``top``, count > 0."""
    long = _with_code_and_year(yearly).unpivot(["commarea", "year"], list(MEASURES), "measure", "requests")
    ranked = long.withColumn(
        "rank", F.rank().over(Window.partitionBy("year", "measure").orderBy(F.desc("requests"))).cast("int")
    )
    return ranked.where((F.col("rank") <= top) & (F.col("requests") > 0)).select(
        "year", "measure", "commarea", F.col("requests").cast("bigint"), "rank"
    )


def top_areas_by_measure(spark: SparkSession, landed_dir: str) -> DataFrame:
    """For each year and measure, the areas with the most requests, ties kept."""
    return top_areas(yearly_counts_frame(spark, landed_dir))


def yearly_change(yearly: DataFrame) -> DataFrame:
    """Each measure minus the same area's count of the previous calendar year, NULL without one."""
    rows = _with_code_and_year(yearly)
    w = Window.partitionBy("commarea").orderBy("year")
    prev_year = F.lag("year").over(w)
    out = [F.col("commarea"), F.col("year")]
    for m in MEASURES:
        out.append(
            F.when(prev_year == F.col("year") - 1, F.col(m) - F.lag(m).over(w)).cast("bigint").alias(m)
        )
    return rows.select(*out)


def year_over_year_change(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Change of each area's measures against the same area's previous calendar year."""
    return yearly_change(yearly_counts_frame(spark, landed_dir))


def per_capita_requests(yearly: DataFrame, census: DataFrame) -> DataFrame:
    """Requests of the five measures per 1,000 residents per key; areas without census rows drop out."""
    pops = dimensions.census_sums(census.where(F.col("commarea").isNotNull())).select(
        F.col("commarea").alias("census_area"), F.col("total_pop").alias("population")
    )
    rows = yearly.select(
        "commarea_year",
        key_code("commarea_year").try_cast("bigint").alias("census_area"),
        reduce(lambda a, b: a + b, [F.col(m) for m in MEASURES]).alias("total_requests"),
    )
    joined = rows.join(pops, "census_area", "inner")
    return joined.select(
        "commarea_year",
        F.col("total_requests").cast("bigint"),
        F.col("population").cast("bigint"),
        F.when(F.col("population") != 0, F.col("total_requests") * 1000.0 / F.col("population")).alias(
            "requests_per_1000"
        ),
    )


def requests_per_capita(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Requests of the five measures per 1,000 residents for each area and year."""
    return per_capita_requests(yearly_counts_frame(spark, landed_dir), LandedInputs(spark, landed_dir).census())


def linear_forecast(yearly: DataFrame) -> DataFrame:
    """Next year's count per (area, measure) from a least-squares line through the observed years.

    Per series: the observed years and counts, the last observed year and
    count, the fitted slope, and the forecast for the year after the last
    one, floored at 0. A series with one point forecasts its last count.
    """
    long = _with_code_and_year(yearly).unpivot(["commarea", "year"], list(MEASURES), "measure", "requests")
    fit = long.groupBy("commarea", "measure").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("year").alias("last_year"),
        F.max_by("requests", "year").alias("last_count"),
        F.regr_slope(F.col("requests"), F.col("year")).alias("slope"),
        F.regr_intercept(F.col("requests"), F.col("year")).alias("intercept"),
    )
    next_year = F.col("last_year") + 1
    trend = F.col("intercept") + F.col("slope") * next_year
    return fit.select(
        "commarea",
        "measure",
        next_year.cast("int").alias("forecast_year"),
        F.col("points").cast("bigint"),
        F.col("last_year").cast("int"),
        F.col("last_count").cast("bigint"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.greatest(F.coalesce(trend, F.col("last_count").cast("double")), F.lit(0.0)).alias("forecast"),
    )


def forecast_yearly_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Forecast next year's count of each measure per area from both systems' yearly series."""
    return linear_forecast(yearly_counts_frame(spark, landed_dir))


# ---------------------------------------------------------------- current feed


def current_requests_latest_version(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Latest version of each current-system request, merged into the stored latest table.

    A newer version replaces the stored row, an older one is ignored. The table
    is made for lookups of single requests: see :func:`request_by_number`.
    """
    table = latest_requests(store_for(spark, landed_dir))
    table.merge(LandedInputs(spark, landed_dir).current(), newest_by=["last_modified_date"])
    return table.read()


def latest_requests(store: TableStore) -> KeyedTable:
    """The stored table of the latest version of each current-system request."""
    return store.keyed("current_requests_latest", "sr_number", buckets=32, bloom=True)


def request_by_number(spark: SparkSession, landed_dir: str, sr_number: str) -> DataFrame:
    """One request from the stored table of latest versions, read from one bucket; no row if there is none."""
    return latest_requests(store_for(spark, landed_dir)).lookup(sr_number)


def duplicate_chains(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each duplicate request resolved through its parents to the root request."""
    requests = LandedInputs(spark, landed_dir).text("service_requests").select("sr_number", "parent_sr_number")
    return chains.duplicate_chains(requests)


def resolution_quantiles(current: DataFrame) -> DataFrame:
    """Per request type: rows used, approximate median and 90th percentile of hours to close."""
    # A difference of local times, which no time zone's clock changes can alter.
    took = F.col("closed_date") - F.col("created_date")
    day, hour, minute, second = (F.extract(F.lit(part), took) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    hours = (((day * 24 + hour) * 60 + minute) * 60 + second).cast("double") / 3600
    used = current.where(
        F.col("sr_type").isNotNull()
        & F.col("created_date").isNotNull()
        & F.col("closed_date").isNotNull()
        & (F.col("closed_date") >= F.col("created_date"))
    ).select("sr_type", hours.alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return used.groupBy("sr_type").agg(F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "sr_type", "requests", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def resolution_time_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile hours from creation to closing per request type."""
    return resolution_quantiles(LandedInputs(spark, landed_dir).current(["sr_type", "created_date", "closed_date"]))


def distinct_requests(current: DataFrame) -> DataFrame:
    """Per (area, year): exact rows and a sketch estimate of distinct request numbers."""
    return (
        current.select(
            plain_code("community_area").alias("commarea"), year_of("created_date").alias("year"), "sr_number"
        )
        .where(F.col("commarea").isNotNull() & F.col("year").isNotNull())
        .groupBy("commarea", "year")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.approx_count_distinct("sr_number", DISTINCT_RSD).alias("distinct_requests"),
        )
    )


def distinct_requests_approx(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate distinct request numbers per area and year, discounting repeats and re-exports."""
    return distinct_requests(LandedInputs(spark, landed_dir).current(["sr_number", "created_date", "community_area"]))


def legacy_links(current_text: DataFrame, feeds_text: list[DataFrame]) -> DataFrame:
    """Per year: migrated legacy rows, and how many name an old-system request number.

    Legacy rows are first counted per (year, named number), which collapses a
    number named by many rows before the shuffle; that small table is joined
    with the distinct old-system numbers.
    """
    legacy = (
        current_text.where(read_flag("legacy_record") == F.lit(True))
        .select(
            year_of(read_timestamp("created_date")).alias("year"),
            F.trim(F.col("legacy_sr_number")).alias("number"),
        )
        .groupBy("year", "number")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = (
        reduce(DataFrame.unionByName, [f.select(F.col("service_request_number").alias("number")) for f in feeds_text])
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    joined = legacy.join(known, "number", "left")
    return joined.groupBy("year").agg(
        F.sum("rows").cast("bigint").alias("legacy_rows"),
        F.sum(F.when(F.col("linked"), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("linked"),
    ).select("year", "legacy_rows", "linked", (F.col("legacy_rows") - F.col("linked")).alias("unlinked"))


def legacy_link_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Migrated legacy rows per year, and how many link to an old-system request number."""
    inputs = LandedInputs(spark, landed_dir)
    return legacy_links(inputs.text("service_requests"), [inputs.text(f.name) for f in HISTORICAL_FEEDS])


__all__ = [
    "citywide_totals",
    "citywide_yearly_totals",
    "current_requests_latest_version",
    "distinct_requests",
    "distinct_requests_approx",
    "duplicate_chains",
    "forecast_yearly_counts",
    "legacy_link_check",
    "legacy_links",
    "linear_forecast",
    "per_capita_requests",
    "requests_per_capita",
    "resolution_quantiles",
    "resolution_time_quantiles",
    "top_areas",
    "top_areas_by_measure",
    "year_over_year_change",
    "yearly_change",
]
