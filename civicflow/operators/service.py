"""How well requests are served: time to completion by income of the area, and its prediction for new requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.measures import MEASURES
from civicflow.operators.numbering import numbered
from civicflow.sources.staging import staged

HOUR = 3_600_000_000  # in microseconds, the finest unit of a timestamp


def duration(start: str, end: str) -> Column:
    """Microseconds between two timestamps; NULL if one is missing or the end comes first."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.when(micros >= 0, micros)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group the smallest ``value`` (in microseconds) that at least half of the group's do not exceed.

    Values are counted by the hour first. Only the hour in which a group's median lies is then looked at closely, so no
    group is ever sorted as a whole.
    """
    counts = staged(rows.filter(F.col(value).isNotNull()).groupBy(*keys, (F.col(value) / HOUR).cast("long").alias("hour"), value).agg(F.count("*").alias("n")))
    ordered = lambda by, *within: Window.partitionBy(*keys, *within).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    hours = counts.groupBy(*keys, "hour").agg(F.sum("n").alias("n")).withColumns({
        "up_to": F.sum("n").over(ordered("hour")), "all": F.sum("n").over(Window.partitionBy(*keys)),
    })
    middle = hours.filter("2 * up_to >= all and 2 * (up_to - n) < all").select(*keys, "hour", (F.col("up_to") - F.col("n")).alias("before"), "all")
    close = counts.join(middle, [*keys, "hour"]).withColumn("up_to", F.col("before") + F.sum("n").over(ordered(value, "hour")))
    return close.filter("2 * up_to >= all").groupBy(*keys).agg(F.min(value).alias("median"))


def income_fifths(sums: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas of the dimension with inhabitants: commarea, total_pop and income_fifth, from 1 for the poorest fifth."""
    known = areas.filter("area_number is not null").select(F.col("area_number").cast("bigint").alias("commarea")).distinct()
    peopled = sums.filter("total_pop > 0").join(known, "commarea", "left_semi")
    ranked = numbered(peopled, F.col("total_income") / F.col("total_pop"), "commarea", name="place")
    n = ranked.count()
    return ranked.select("commarea", "total_pop", F.ceil(5 * (F.col("place") + 1) / F.lit(n)).cast("int").alias("income_fifth"))


def service_by_fifth(requests: DataFrame, fifths: DataFrame) -> DataFrame:
    """Per income fifth and measure: areas, population, requests, requests per 1,000 people and median hours to closing."""
    people = fifths.groupBy("income_fifth").agg(F.count("*").alias("areas"), F.sum("total_pop").alias("population"))
    rows = people.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES))))
    placed = requests.filter("measure is not null").select(F.col("area").cast("bigint").alias("commarea"), "measure", duration("created", "closed").alias("took"))
    placed = placed.join(fifths.select("commarea", "income_fifth"), "commarea").drop("commarea")
    keys = ["income_fifth", "measure"]
    counted = placed.groupBy(*keys).agg(F.count("*").alias("requests"))
    joined = rows.join(counted, keys, "left").join(exact_medians(placed, keys, "took"), keys, "left").fillna(0, ["requests"])
    return joined.select(
        *keys, "areas", "population", "requests", (F.col("requests") * 1000 / F.col("population")).alias("requests_per_1000"),
        (F.col("median") / HOUR).alias("median_hours"),
    )


# Each level refines the one before, as far as it has enough requests.
_LEVELS = (["measure"], ["source", "measure"], ["source", "measure", "area"], ["source", "measure", "area", "month"])


def predicted_hours(requests: DataFrame, cutoff: dt.datetime, enough: float = 50.0) -> DataFrame:
    """Requests created from ``cutoff`` on, with actual_hours and predicted_hours until they are closed.

    The model knows only what was created and closed before the cut-off: median hours by measure, by source, by area and
    by calendar month. Medians of areas and months count half once they rest on ``enough`` requests, and more beyond. Groups never seen take the coarser median; without any closed request, 0 hours are predicted.
    Rows without a measure or creation time take no part.
    """
    start = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    used = requests.filter("measure is not null and created is not null").select(
        "source", "request_number", "measure", "created", "closed", "area", F.month("created").alias("month"), (duration("created", "closed") / HOUR).alias("actual_hours")
    )
    known = staged(used.filter((F.col("created") < start) & (F.col("closed") < start) & F.col("actual_hours").isNotNull()).select("source", "measure", "area", "month", "actual_hours"))
    middle = F.percentile_approx("actual_hours", 0.5, 10_000)
    overall = known.agg(middle.alias("median")).first()["median"] or 0.0
    asked = used.filter(F.col("created") >= start).withColumn("predicted_hours", F.lit(float(overall)))
    for keys in _LEVELS:
        medians = known.dropna(subset=keys).groupBy(*keys).agg(middle.alias("median"), F.count("*").alias("n"))
        asked = asked.join(medians, keys, "left")
        share = F.col("n") / (F.col("n") + enough)
        # How long each source takes for a measure is the basis; finer medians only correct it.
        refined = F.col("median") if len(keys) < 3 else share * F.col("median") + (1 - share) * F.col("predicted_hours")
        asked = asked.withColumn("predicted_hours", F.coalesce(refined, "predicted_hours")).drop("median", "n")
    return asked.select("source", "request_number", "measure", "created", "actual_hours", "predicted_hours")
