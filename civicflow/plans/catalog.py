"""Named tables: the whole batch layer declared in the catalog, and a profile of what it holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.plans.batch import BatchTables, build_batch_layer, lookup_table, yearly_table
from civicflow.sources.layouts import ALL_LAYOUTS
from civicflow.sources.tables import TableStore, store_for

# Plain names, for people who query the tables by SQL.
NAMES = BatchTables(
    base_prefix="", historical="historical_rollup", yearly="yearly_counts", counters="yearly_counters",
    lookup="area_lookup", income="income_by_area",
)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: its place from 1, type, rows of the table and NULLs among them. One pass over the table."""
    nulls = [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(df.schema)]
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col("rows_total"), F.col(f"n{i}").alias("null_values"),
        )
        for i, f in enumerate(df.schema)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("rows_total"), *nulls)
    return counted.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*columns)))


def declare_batch_layer(spark: SparkSession, landed_dir: str, store: TableStore) -> list[str]:
    """Build the batch layer with every table named in the store's catalog database; return the bare names.

    Base tables are written first and read back by name for all that is made of them.
    """
    build_batch_layer(spark, landed_dir, store, NAMES)
    for table in (yearly_table(store, NAMES.yearly), yearly_table(store, NAMES.counters), lookup_table(store, NAMES.lookup)):
        table.declare()
    return [layout.name for layout in ALL_LAYOUTS] + [NAMES.historical, NAMES.yearly, NAMES.counters, NAMES.lookup, NAMES.income]


def catalog_build(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Declare and fill all tables of the batch layer by name, and profile each column of each table read by its name."""
    store = TableStore(spark, store_for(spark, landed_dir).path("catalog"))
    tables = declare_batch_layer(spark, landed_dir, store)
    return reduce(DataFrame.unionByName, [column_profile(store.read(name).drop("bucket"), name) for name in tables])
