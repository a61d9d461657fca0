"""The five measures and the small value rules around them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five measures, in publishing order.
MEASURES = ("street_lights", "rodents", "graffiti", "potholes", "sanitation_codes")

# Exact request-type labels of the current reporting system, one per measure.
# Matching is exact: case, blanks and Unicode all matter.
CURRENT_LABELS = {
    "street_lights": "Street Light Out Complaint",
    "rodents": "Rodent Baiting/Rat Complaint",
    "graffiti": "Graffiti Removal Request",
    "potholes": "Pothole in Street Complaint",
    "sanitation_codes": "Sanitation Code Violation",
}

# Census value meaning "missing".
CENSUS_MISSING = -666666666


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_sentinel(value: Column | str, sentinel: int = CENSUS_MISSING) -> Column:
    """Turn the missing-value sentinel, and NULL, into 0."""
    v = _col(value)
    return F.when(v.isNull() | (v == F.lit(sentinel)), F.lit(0)).otherwise(v)


def per_capita(total: Column | str, population: Column | str, scale: int = 0) -> Column:
    """total / population rounded half up to ``scale`` digits, as decimal(10, scale).

    NULL when the population is 0 or the value needs more than 10 digits.
    """
    ratio = exact_ratio(total, population)
    return F.round(ratio, scale).try_cast(f"decimal(10,{scale})")


def exact_ratio(total: Column | str, population: Column | str) -> Column:
    """Unrounded decimal ratio of two whole numbers; NULL when dividing by 0."""
    return F.try_divide(_col(total).cast("decimal(20,0)"), _col(population).cast("decimal(20,0)"))


def dash_zero(count: Column | str) -> Column:
    """Show a count as decimal text, with 0 shown as '-'."""
    c = _col(count)
    return F.when(c == 0, F.lit("-")).otherwise(c.cast("string"))


def presence_flag(text: Column | str) -> Column:
    """True for any present, non-empty form field, whatever its text ('0' and 'false' included)."""
    return F.coalesce(F.length(_col(text)) > 0, F.lit(False))
