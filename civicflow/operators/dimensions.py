"""The area dimension, the name lookup, and census sums.

Every join here is between aggregates whose size is bounded by the number of
area codes. Spark chooses how to join them by their size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.keys import pad_code
from civicflow.functions.measures import exact_ratio, mask_sentinel, per_capita

def named_codes(areas: DataFrame) -> DataFrame:
    """(community, area) pairs of the typed dimension with neither part NULL."""
    return areas.where(F.col("community").isNotNull() & F.col("area_number").isNotNull()).select(
        "community", F.col("area_number").alias("area")
    )


def area_lookup(areas: DataFrame) -> DataFrame:
    """One row per exact community name with its zero-padded area code.

    Repeated dimension rows do not matter; a name listed under several codes
    publishes the numerically highest.
    """
    return (
        named_codes(areas)
        .groupBy("community")
        .agg(F.max("area").alias("area"))
        .select("community", pad_code("area").alias("commarea"))
    )


def area_code_conflicts(areas: DataFrame) -> DataFrame:
    """Names listed under two or more distinct codes, with the code the lookup publishes."""
    return (
        named_codes(areas)
        .groupBy("community")
        .agg(F.array_sort(F.collect_set("area")).alias("codes"), F.max("area").alias("published_code"))
        .where(F.size("codes") >= 2)
    )


def census_sums(census: DataFrame) -> DataFrame:
    """Income and population summed per census area code, the sentinel and NULL counting 0.

    Each column is masked on its own. A NULL code forms its own group.
    """
    return census.groupBy("commarea").agg(
        F.sum(mask_sentinel("agg_income")).cast("bigint").alias("total_income"),
        F.sum(mask_sentinel("total_pop")).cast("bigint").alias("total_pop"),
        F.count(F.lit(1)).alias("block_count"),
    )


def income_by_area(census: DataFrame, areas: DataFrame, scale: int = 0) -> DataFrame:
    """Per-capita income per area, one row per matching dimension row, lowest first.

    Census codes without a dimension row vanish; a repeated dimension row
    repeats its output row. ``income_pc`` is rounded half up to ``scale``
    digits; the order follows the unrounded ratio, NULL first, then the code.
    """
    sums = census_sums(census.where(F.col("commarea").isNotNull()))
    dims = areas.where(F.col("area_number").isNotNull()).select(
        F.col("community").alias("community_name"), F.col("area_number").cast("bigint").alias("dim_area")
    )
    joined = sums.join(dims, sums["commarea"] == dims["dim_area"], "inner")
    return joined.select(
        "community_name",
        "commarea",
        "total_income",
        "total_pop",
        per_capita("total_income", "total_pop", scale).alias("income_pc"),
        exact_ratio("total_income", "total_pop").alias("ratio"),
    )


def order_by_ratio(rows: DataFrame) -> DataFrame:
    """Sort income rows by the unrounded ratio (NULL first), then by code; drop the ratio."""
    return rows.orderBy(F.asc_nulls_first("ratio"), F.asc("commarea")).drop("ratio")
