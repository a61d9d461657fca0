"""Declared layouts of the eight landed exports.

Each export is bound to its column names by position, then typed column by
column. A layout lists ``(name, kind)`` pairs in export order; ``kind`` is one
of string, timestamp, boolean, double, tinyint or int. Decimal measurements
(coordinates, shape sizes) are read as doubles rather than whole decimals so
that no precision is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SPARK_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "tinyint": T.ByteType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}


@dataclass(frozen=True)
class Layout:
    """One export: its table name, typed columns in export order, and its area column."""

    name: str
    columns: tuple[tuple[str, str], ...]
    area_column: str | None = "community_area"
    date_column: str | None = "creation_date"
    number_column: str | None = "service_request_number"

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def text_schema(self) -> T.StructType:
        """All-string schema for reading the raw export."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n, _ in self.columns])

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in self.columns])

    @property
    def typed_columns(self) -> list[tuple[str, str]]:
        """Columns that are read into a non-text type."""
        return [(n, k) for n, k in self.columns if k != "string"]


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split(","):
        name, kind = item.split(":")
        out.append((name.strip(), kind.strip()))
    return tuple(out)


SERVICE_REQUESTS = Layout(
    "service_requests",
    _cols(
        "sr_number:string, sr_type:string, sr_short_code:string, owner_department:string, status:string,"
        " created_date:timestamp, last_modified_date:timestamp, closed_date:timestamp,"
        " street_address:string, city:string, state:string, zip_code:string, street_number:string,"
        " street_direction:string, street_name:string, street_type:string, duplicate:boolean,"
        " legacy_record:boolean, legacy_sr_number:string, parent_sr_number:string,"
        " community_area:tinyint, ward:tinyint, electrical_district:string, electricity_grid:string,"
        " police_sector:string, police_district:string, police_beat:string, precinct:string,"
        " sanitation_division_days:string, created_hour:tinyint, created_day_of_week:tinyint,"
        " created_month:tinyint, x_coordinate:double, y_coordinate:double, latitude:double,"
        " longitude:double, location:string"
    ),
    date_column="created_date",
    number_column="sr_number",
)

_STREET_LIGHTS = _cols(
    "creation_date:timestamp, status:string, completion_date:timestamp, service_request_number:string,"
    " service_request_type:string, address:string, zip:int, x_coordinate:double, y_coordinate:double,"
    " ward:tinyint, police_district:string, community_area:tinyint, latitude:double, longitude:double,"
    " location:string"
)

HIST_STREET_LIGHTS_ALL = Layout("hist_street_lights_all", _STREET_LIGHTS)
HIST_STREET_LIGHTS_ONE = Layout("hist_street_lights_one", _STREET_LIGHTS)

HIST_SANITATION_CODE = Layout(
    "hist_sanitation_code",
    _cols(
        "creation_date:timestamp, status:string, completion_date:timestamp, service_request_number:string,"
        " service_request_type:string, details:string, address:string, zip:int, x_coordinate:double,"
        " y_coordinate:double, ward:tinyint, police_district:string, community_area:tinyint,"
        " latitude:double, longitude:double, location:string"
    ),
)

HIST_GRAFFITI = Layout(
    "hist_graffiti",
    _cols(
        "creation_date:timestamp, status:string, completion_date:timestamp, service_request_number:string,"
        " service_request_type:string, graffiti_details1:string, graffiti_details_2:string, address:string,"
        " zip:int, x_coordinate:double, y_coordinate:double, ward:tinyint, police_district:string,"
        " community_area:tinyint, ssa:string, latitude:double, longitude:double, location:string"
    ),
)

HIST_POTHOLES = Layout(
    "hist_potholes",
    _cols(
        "creation_date:timestamp, status:string, completion_date:timestamp, service_request_number:string,"
        " service_request_type:string, current_activity:string, most_recent_action:string,"
        " potholes_details1:int, address:string, zip:int, x_coordinate:double, y_coordinate:double,"
        " ward:tinyint, police_district:string, community_area:tinyint, ssa:string, latitude:double,"
        " longitude:double, location:string"
    ),
)

HIST_RODENT = Layout(
    "hist_rodent",
    _cols(
        "creation_date:timestamp, status:string, completion_date:timestamp, service_request_number:string,"
        " service_request_type:string, rodent_details1:int, rodent_details_2:int, rodent_details_3:int,"
        " current_activity:string, most_recent_action:string, address:string, zip:int,"
        " x_coordinate:double, y_coordinate:double, ward:tinyint, police_district:string,"
        " community_area:tinyint, latitude:double, longitude:double, location:string"
    ),
)

COMMUNITY_AREAS = Layout(
    "community_areas",
    _cols(
        "geom:string, perimeter:string, area:tinyint, commarea:tinyint, commarea_id:tinyint,"
        " area_number:tinyint, community:string, area_num1:tinyint, shape_area:double, shape_len:double"
    ),
    area_column="area_number",
    date_column=None,
    number_column=None,
)

# The six old-system feeds, in the order their counts are published.
HISTORICAL_FEEDS = (
    HIST_STREET_LIGHTS_ALL,
    HIST_STREET_LIGHTS_ONE,
    HIST_RODENT,
    HIST_GRAFFITI,
    HIST_POTHOLES,
    HIST_SANITATION_CODE,
)

# Which measure each old-system feed contributes to.
FEED_MEASURE = {
    "hist_street_lights_all": "street_lights",
    "hist_street_lights_one": "street_lights",
    "hist_rodent": "rodents",
    "hist_graffiti": "graffiti",
    "hist_potholes": "potholes",
    "hist_sanitation_code": "sanitation_codes",
}

ALL_LAYOUTS = (SERVICE_REQUESTS, *HISTORICAL_FEEDS, COMMUNITY_AREAS)
LAYOUTS = {layout.name: layout for layout in ALL_LAYOUTS}

# Typed inputs that land already typed.
CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("block_id", T.LongType(), True),
        T.StructField("commarea", T.LongType(), True),
        T.StructField("agg_income", T.LongType(), True),
        T.StructField("total_pop", T.LongType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
        T.StructField("neighbourhood", T.StringType(), True),
        T.StructField("street_lights", T.StringType(), True),
        T.StructField("rodents", T.StringType(), True),
        T.StructField("graffiti", T.StringType(), True),
        T.StructField("potholes", T.StringType(), True),
        T.StructField("sanitation_codes", T.StringType(), True),
    ]
)
