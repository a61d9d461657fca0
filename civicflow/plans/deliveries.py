"""Keeping the stored current-system requests and their yearly counts up to date, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.measures import MEASURES
from civicflow.operators import tallies
from civicflow.plans.batch import yearly_table
from civicflow.sources.staging import staged
from civicflow.sources.tables import TableStore


def one_row_each(requests: DataFrame) -> DataFrame:
    """Each sr_number once, from its row with the greatest last_modified_date (NULL is least).

    If rows tie, each column takes its greatest value among them, so the result does not depend on their order.
    """
    # Ranks let Spark drop older rows before it shuffles them, and the rows that stay travel as they are.
    newest = Window.partitionBy("sr_number").orderBy(F.desc_nulls_last("last_modified_date"))
    latest = requests.withColumn("__rank", F.rank().over(newest)).filter("__rank = 1")
    return latest.groupBy("sr_number").agg(*[F.max(c).alias(c) for c in requests.columns if c != "sr_number"]).select(*requests.columns)


def apply_delivery(store: TableStore, delivery: DataFrame) -> DataFrame:
    """Merge typed requests into the stored ones and return every yearly count this changed.

    A delivered request replaces the stored one with its number; others stay, and only buckets with delivered requests are
    rewritten. One row per (commarea_year, measure) whose count differs: before_count and after_count, 0 for a missing key.
    A store without requests takes the delivery as its first.

    The counts are taken again from the four columns they need of the stored table and compared with the stored counts. A
    run that stopped between the two tables is thus put right by the next one, and the same delivery changes nothing twice.
    """
    requests = store.keyed("requests", "sr_number", buckets=32, bloom=True)
    requests.merge(delivery, one_each=one_row_each)
    counts = yearly_table(store)
    current = (requests.read() if requests.read() is not None else delivery).select(*tallies.CURRENT_COLUMNS)
    after = tallies.by_key(tallies.current_counts(tallies.area_year_tallies(current, {})))
    before = counts.read()
    before = after.limit(0) if before is None else before
    both = before.withColumnsRenamed({m: f"{m}_before" for m in MEASURES}).join(after, "commarea_year", "full")
    both = both.filter("commarea_year is not null").fillna(0)
    changed = staged(both.filter(" or ".join(f"{m} != {m}_before" for m in MEASURES)))
    counts.merge(changed.select("commarea_year", *MEASURES))
    each = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_before").alias("before_count"), F.col(m).alias("after_count")) for m in MEASURES]
    return changed.select("commarea_year", F.inline(F.array(*each))).filter("before_count != after_count")
