"""Typed views over a folder of landed tables.

Jobs ask for typed frames by export name. Typing is a projection over the
landed text, so each job reads and converts only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators.conform import conform
from civicflow.sources.landed import read_landed, table_scan
from civicflow.sources.layouts import HISTORICAL_FEEDS, LAYOUTS


class LandedInputs:
    """The landed exports and typed inputs of one folder or catalog database; ``fmt`` is the format of a folder's exports."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def text(self, name: str) -> DataFrame:
        """Landed export ``name`` as text, bound to its declared names."""
        return read_landed(self.spark, self.base_dir, LAYOUTS[name], self.fmt)

    def typed(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Landed export ``name`` typed by its declared layout (all columns, or only ``columns``)."""
        return conform(self.text(name), LAYOUTS[name], columns)

    def current(self, columns: list[str] | None = None) -> DataFrame:
        return self.typed("service_requests", columns)

    def feeds(self, columns: list[str] | None = None) -> dict[str, DataFrame]:
        """The six typed old-system feeds by name."""
        return {feed.name: self.typed(feed.name, columns) for feed in HISTORICAL_FEEDS}

    def areas(self, columns: list[str] | None = None) -> DataFrame:
        return self.typed("community_areas", columns)

    def census(self) -> DataFrame:
        return table_scan(self.spark, self.base_dir, "census_blocks")

    def messages(self) -> DataFrame:
        return table_scan(self.spark, self.base_dir, "report_messages")

    def submissions(self) -> DataFrame:
        return table_scan(self.spark, self.base_dir, "report_submissions")
