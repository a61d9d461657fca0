"""Ingest quality: how many values of each typed column were missing or unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.parsing import is_missing, read_typed
from civicflow.sources.layouts import Layout


def quality_counts(text: DataFrame, layout: Layout) -> DataFrame:
    """Per typed (non-text) column of one landed export: rows, missing, unreadable, readable.

    ``missing`` counts NULL and blank text; ``unreadable`` counts present text
    that the reading rules turn into NULL. The export is scanned once and
    reduced by one global aggregate, whose partial form runs in every task.
    """
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    for name, kind in layout.typed_columns:
        missing = is_missing(name)
        unreadable = ~missing & read_typed(name, kind).isNull()
        aggs.append(F.count_if(missing).alias(f"{name}__missing"))
        aggs.append(F.count_if(unreadable).alias(f"{name}__unreadable"))
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__missing").alias("missing"),
                    F.col(f"{name}__unreadable").alias("unreadable"),
                )
                for name, _ in layout.typed_columns
            ]
        )
    )
    return (
        text.agg(*aggs)
        .select(F.lit(layout.name).alias("table_name"), "rows_total", per_column.alias("q"))
        .select(
            "table_name",
            F.col("q.column_name").alias("column_name"),
            "rows_total",
            F.col("q.missing").alias("missing"),
            F.col("q.unreadable").alias("unreadable"),
            (F.col("rows_total") - F.col("q.missing") - F.col("q.unreadable")).alias("readable"),
        )
    )
