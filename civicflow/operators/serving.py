"""Keyed serving tables: upserts, key lookups, prefix scans and cell layouts.

Serving rows are keyed ``AA_YYYY``. A point lookup is an exact-key semi join;
a prefix scan for area ``c`` returns keys starting with ``c_``. Because codes
never contain an underscore, that prefix test equals comparing the text
before the first underscore with ``c``, so scans are equi-joins rather than
per-pair string tests.

A cell is one ``(row_key, family:qualifier, value)`` triple, the layout a
wide-column store exposes; the helpers convert both ways.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.keys import key_code, key_year, strip_prefix
from civicflow.functions.measures import MEASURES

CELL_FAMILY = "request"


def merge_keyed(
    stored: DataFrame | None, updates: DataFrame, key: list[str] | str, newest_by: list[str] | None = None,
    before: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Upsert: stored rows whose key has no update, plus the updates.

    Both inputs are read once and grouped together. Idempotent, and independent of row order in either input. With
    ``newest_by`` the row of a key that is greatest in these columns stays, NULL being least; between equals, an update.
    Without it ``updates`` must hold each key once. ``before`` is applied to the rows of both before they are grouped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if stored is None:
        stored = updates.limit(0)
    rest = F.struct(*[c for c in stored.columns if c not in keys]).alias("row")
    age = lambda new: F.struct(*(newest_by or []), F.lit(new).alias("new")).alias("age")
    both = stored.select(*keys, rest, age(0)).unionByName(updates.select(*keys, rest, age(1)))
    newest = before(both).groupBy(*keys).agg(F.max_by("row", "age").alias("row"))
    return newest.select(*[c if c in keys else F.col("row")[c].alias(c) for c in stored.columns])


def point_lookup(serving: DataFrame, requested: DataFrame, key: str = "commarea_year") -> DataFrame:
    """Serving rows whose key equals a requested key; each row once, however often it is asked for."""
    return serving.join(requested.select(F.col(key)).distinct(), key, "left_semi")


def prefix_scan(serving: DataFrame, codes: DataFrame, key: str = "commarea_year") -> DataFrame:
    """(commarea, serving row) for every serving key beginning with ``commarea + '_'``."""
    wanted = codes.select("commarea").distinct()
    rows = serving.withColumn("commarea", key_code(key))
    return rows.join(wanted, "commarea", "inner").select("commarea", *serving.columns)


def rows_to_cells(serving: DataFrame, key: str = "commarea_year", family: str = CELL_FAMILY) -> DataFrame:
    """One (row_key, 'family:measure', value) cell per measure of each serving row."""
    return serving.unpivot(key, list(MEASURES), "measure", "value").select(
        F.col(key).alias("row_key"),
        F.concat(F.lit(f"{family}:"), F.col("measure")).alias("column"),
        F.col("value").cast("bigint").alias("value"),
    )


def cells_to_rows(cells: DataFrame, family: str = CELL_FAMILY) -> DataFrame:
    """Fold cells back into one wide record per row key, recovering area code and year.

    The measure name is the column name without its first ``len(family) + 1``
    characters. A measure with no cell is NULL.
    """
    qualifier = strip_prefix("column", f"{family}:")
    return (
        cells.select("row_key", qualifier.alias("measure"), "value")
        .groupBy("row_key")
        .agg(*[F.max(F.when(F.col("measure") == F.lit(m), F.col("value"))).alias(m) for m in MEASURES])
        .select("row_key", key_code("row_key").alias("commarea"), key_year("row_key").alias("year"), *MEASURES)
    )


def cells_to_map(cells: DataFrame) -> DataFrame:
    """Fold each row key's cells into a map from column name to value.

    A row key holds one cell per column, so each group is bounded by the
    number of columns.
    """
    return cells.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells")
    )
