"""Column-level helpers: reading exported text, serving keys and measure rules."""

from civicflow.functions.keys import (
    compose_key,
    key_code,
    key_year,
    pad_code,
    plain_code,
    strip_prefix,
)
from civicflow.functions.measures import (
    CENSUS_MISSING,
    CURRENT_LABELS,
    MEASURES,
    dash_zero,
    exact_ratio,
    mask_sentinel,
    per_capita,
    presence_flag,
)
from civicflow.functions.parsing import (
    is_missing,
    read_area,
    read_double,
    read_flag,
    read_timestamp,
    read_typed,
    read_whole,
    year_of,
)

__all__ = [
    "CENSUS_MISSING",
    "CURRENT_LABELS",
    "MEASURES",
    "compose_key",
    "dash_zero",
    "exact_ratio",
    "is_missing",
    "key_code",
    "key_year",
    "mask_sentinel",
    "pad_code",
    "per_capita",
    "plain_code",
    "presence_flag",
    "read_area",
    "read_double",
    "read_flag",
    "read_timestamp",
    "read_typed",
    "read_whole",
    "strip_prefix",
    "year_of",
]
