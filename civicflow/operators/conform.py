"""Typing landed text into declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicflow.functions.parsing import read_typed
from civicflow.sources.layouts import LAYOUTS, Layout


def conform(text: DataFrame, layout: Layout | str, columns: list[str] | None = None) -> DataFrame:
    """Type the columns of a landed export by their declared kinds.

    The result keeps the export's column order and names (all columns, or
    only ``columns``); one output row per input row. Unreadable values become
    NULL instead of failing the job. The conversion is one projection, so the
    scan reads only the columns that are typed.
    """
    if isinstance(layout, str):
        layout = LAYOUTS[layout]
    wanted = layout.columns if columns is None else [(n, k) for n, k in layout.columns if n in set(columns)]
    return text.select(*[read_typed(name, kind).alias(name) for name, kind in wanted])
