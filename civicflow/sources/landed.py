"""Reading landed exports.

An export lands either as CSV text (comma-separated, double-quoted, one header
line) or as a columnar copy of that text. Either way every field is a nullable
string, and columns are bound to their declared names by position, as the
export defines them. Typing is a separate step (``operators.conform``).
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources.layouts import LAYOUTS, Layout


def is_database(spark: SparkSession, source: str) -> bool:
    """Whether ``source`` names a database of the catalog (``city``, ``main.city``) rather than a folder."""
    return bool(re.fullmatch(r"\w+(\.\w+)*", source)) and spark.catalog.databaseExists(source)


def table_scan(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` of a folder (as ``<name>.<fmt>``) or of a catalog database, whatever its format there."""
    if is_database(spark, source):
        return spark.table(f"{source}.{name}")
    return spark.read.format(fmt).load(f"{source}/{name}.{fmt}")


def files_by_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files at ``path`` without and with line breaks inside fields.

    Quotes open and close fields and are doubled inside them, so a record that goes on in the next line leaves an odd
    number of quotes in this one. One pass over the lines tells, split into tasks however large the files are. It counts
    bytes, since counting characters takes several times as long.
    """
    unquoted = F.replace("value", F.lit('"'), F.lit(""))
    odd = F.octet_length(unquoted) % 2 != F.octet_length("value") % 2
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), odd.alias("odd"))
    # One row per file.
    files = lines.groupBy("file").agg(F.bool_or("odd").alias("broken")).collect()
    return tuple([unquote(f.file) for f in files if f.broken == broken] for broken in (False, True))


def csv_scan(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a file or directory of CSV text bound by position to ``layout``'s names, all as strings.

    Doubled quotes inside a quoted field are unescaped, and an empty field is
    NULL, quoted or not. Rows with too few fields are padded with NULL and extra
    fields are dropped. Fields may hold line breaks: files with such fields are
    read by one task each, all others in parallel pieces.
    """
    reader = (
        spark.read.schema(layout.text_schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    plain, broken = files_by_line_breaks(spark, path)
    parts = [reader.option("multiLine", multi).csv(files) for multi, files in ((False, plain), (True, broken)) if files]
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], layout.text_schema)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def bind_by_position(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename columns by position to the layout's names, padding missing ones with NULL text."""
    fields = df.schema.fields
    if [f.name for f in fields] == layout.names and all(isinstance(f.dataType, T.StringType) for f in fields):
        return df
    cols = [f.name for f in fields]
    exprs = []
    for i, name in enumerate(layout.names):
        if i < len(cols):
            exprs.append(F.col(f"`{cols[i]}`").cast("string").alias(name))
        else:
            exprs.append(F.lit(None).cast("string").alias(name))
    return df.select(*exprs)


def read_landed(spark: SparkSession, source: str, layout: Layout | str, fmt: str = "parquet") -> DataFrame:
    """Read one landed export as text columns named by ``layout``, from a folder or a catalog database.

    ``fmt`` is the format of a folder's files: 'csv' for raw exports, or any
    columnar format Spark reads ('parquet', 'orc') for a landed copy of the text.
    """
    if isinstance(layout, str):
        layout = LAYOUTS[layout]
    if fmt == "csv" and not is_database(spark, source):
        return csv_scan(spark, f"{source}/{layout.name}.csv", layout)
    return bind_by_position(table_scan(spark, source, layout.name, fmt), layout)
