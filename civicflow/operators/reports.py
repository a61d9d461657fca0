"""Report messages: encoding form submissions and decoding JSON reports.

A report is a JSON object with a string ``neighbourhood`` and five boolean
flags named after the measures. Decoding is strict about JSON types: the
value is parsed into Spark's VARIANT type, which keeps each field's JSON
type, so a flag sent as the text "true" or the number 1 is told apart from a
JSON boolean and rejected, as is malformed JSON or a missing or empty name.
A flag left out reads as false; unknown fields are ignored. Everything runs
as built-in expressions, in batch or in a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.measures import MEASURES, presence_flag

REPORT_FIELDS = ("neighbourhood", *MEASURES)
# A report's fields, each keeping the type it has in JSON.
_REPORT_TYPE = f"struct<{', '.join(f'{name}: variant' for name in REPORT_FIELDS)}>"


def reject_reason() -> Column:
    """Why a message is rejected, or NULL for a valid one, by the fields that :func:`decode_messages` reads."""
    reason = F.when(~F.col("whole"), F.lit("malformed json"))
    reason = reason.when(F.coalesce("name_type", F.lit("")) != F.lit("STRING"), F.lit("name not a string"))
    reason = reason.when(F.col("neighbourhood") == F.lit(""), F.lit("empty name"))
    for flag in MEASURES:
        # As JSON text, only a boolean reads true or false: a string keeps its quotes.
        reason = reason.when(~F.col(f"{flag}_json").isin("true", "false"), F.lit(f"{flag} not a boolean"))
    return reason


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode (partition, offset, ts, value) messages; keep the value and a reject reason.

    Output: partition, offset, ts, value, reject_reason (NULL when valid),
    neighbourhood and the five flags (meaningful for valid rows only).
    Works on a batch or a streaming frame.
    """
    # The parser stops at the end of the first value and ignores what follows. Inside an array, a mark after the text
    # comes second only if the text is exactly one value.
    mark = F.md5("value")
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"'), mark, F.lit('"]')))
    whole = F.coalesce(F.try_variant_get("framed", "$[1]", "string") == mark, F.lit(False))
    # All fields in one pass over the object, instead of a search for each.
    report = F.when(whole, F.try_variant_get("framed", "$[0]", _REPORT_TYPE))
    field = F.col("report").getField
    place = ["partition", "offset", "ts", "value"]
    return (
        # In steps of their own, so that each text is parsed once and each field is read once.
        messages.select(*place, framed.alias("framed"))
        .select(*place, whole.alias("whole"), report.alias("report"))
        .select(
            *place,
            "whole",
            F.schema_of_variant(field("neighbourhood")).alias("name_type"),
            F.try_variant_get(field("neighbourhood"), "$", "string").alias("neighbourhood"),
            *[F.to_json(field(f)).alias(f"{f}_json") for f in MEASURES],
            *[F.coalesce(F.try_variant_get(field(f), "$", "boolean"), F.lit(False)).alias(f) for f in MEASURES],
        )
        .select(*place, reject_reason().alias("reject_reason"), *REPORT_FIELDS)
    )


def valid_reports(decoded: DataFrame) -> DataFrame:
    """Decoded reports that passed validation: partition, offset, ts, neighbourhood, flags."""
    return decoded.where(F.col("reject_reason").isNull()).select("partition", "offset", "ts", "neighbourhood", *MEASURES)


def rejected_reports(decoded: DataFrame) -> DataFrame:
    """Messages that failed validation, with their original text and the reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select("partition", "offset", "ts", "value", "reject_reason")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): a message delivered twice counts once."""
    return messages.dropDuplicates(["partition", "offset"])


def encode_submissions(submissions: DataFrame) -> DataFrame:
    """Form submissions as report messages keyed by neighbourhood.

    Each flag is true for any present, non-empty field, whatever its text.
    ``value`` is JSON of the name (left out when NULL) and the five flags, ``ts`` the time of the submission.
    """
    flags = [presence_flag(f).alias(f) for f in MEASURES]
    rows = submissions.select("submission_id", F.col("submitted_at").alias("ts"), "neighbourhood", *flags)
    value = F.to_json(F.struct(*[F.col(f) for f in REPORT_FIELDS]))
    return rows.select(
        "submission_id",
        "ts",
        F.col("neighbourhood").alias("key"),
        value.alias("value"),
        "neighbourhood",
        *MEASURES,
    )


def latest_by_name(reports: DataFrame, with_place: bool = False) -> DataFrame:
    """Per neighbourhood, the flags of its latest report by (ts, partition, offset).

    The whole row is replaced, so a false flag overwrites a true one. Works
    as a streaming aggregation in update mode: state is one row per name.
    ``with_place`` keeps the report's ts, partition and offset.
    """
    order = ["ts", "partition", "offset"]
    fields = [*MEASURES, *order] if with_place else MEASURES
    latest = F.max_by(F.struct(*fields), F.struct(*order))
    return reports.groupBy("neighbourhood").agg(latest.alias("r")).select("neighbourhood", "r.*")


def latency_by_name(reports: DataFrame, offsets_in_block: int = 65_536) -> DataFrame:
    """Per neighbourhood and year: reports, late ones, and the 99th percentile and maximum of their lag in hours.

    A report's lag is how far its ts lies behind the greatest ts that came before it in its partition. Partitions are
    few and long, so each is cut into blocks of offsets: the greatest ts of earlier blocks comes from one row a block.
    """
    block = F.floor(F.col("offset") / offsets_in_block).alias("block")
    placed = reports.select("partition", block, "offset", "neighbourhood", "ts")
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("partition", "block").agg(F.max("ts").alias("top")).select(
        "partition", "block", F.max("top").over(earlier).alias("before")
    )
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("before", F.max("ts").over(within))
    # A difference of local times, which no time zone's clock changes can alter.
    behind = newest - F.col("ts")
    day, hour, minute, second = (F.extract(F.lit(part), behind) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    micros = (((day * 24 + hour) * 60 + minute) * 60).cast("long") * 1_000_000 + (second * 1_000_000).cast("long")
    lag = F.greatest(F.coalesce(micros, F.lit(0)), F.lit(0))
    lags = placed.join(blocks, ["partition", "block"]).select("neighbourhood", F.year("ts").alias("year"), lag.alias("lag"))
    # Most reports are on time, so counting equal lags first leaves little to sort.
    counts = lags.groupBy("neighbourhood", "year", "lag").agg(F.count("*").alias("n"))
    group = Window.partitionBy("neighbourhood", "year")
    up_to = F.sum("n").over(group.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("up_to", up_to).withColumn("all", F.sum("n").over(group))
    hours = lambda c: c / F.lit(3_600_000_000.0)
    return ranked.groupBy("neighbourhood", "year").agg(
        F.sum("n").alias("reports"),
        F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("late_reports"),
        hours(F.min(F.when(100 * F.col("up_to") >= 99 * F.col("all"), F.col("lag")))).alias("p99_hours"),
        hours(F.max("lag")).alias("max_hours"),
    )
