"""Reference SQL for DuckDB, used to test the Spark jobs.

Each constant is one DuckDB query over the landed tables, registered as
views under their table names, that states what the Spark job of the same
name returns. The statements are written independently of the Spark plans:
the historical rollup, for instance, is the literal six-way inner join of
per-feed counts that the Spark job replaces with a single grouped pass.
"""

from __future__ import annotations


def _area(c: str) -> str:
    """Whole-number area code from text: trimmed decimal, fraction dropped, tinyint range."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trunc(CAST(trim({c}) AS DOUBLE)) AS TINYINT) END"
    )


def _ts(c: str) -> str:
    """Zone-less timestamp from yyyy-MM-dd[(T| )HH:mm[:ss[.f]]] text."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?') "
        f"THEN TRY_CAST(trim({c}) AS TIMESTAMP) END"
    )


def _flag(c: str) -> str:
    return (
        f"CASE WHEN lower(trim({c})) IN ('true','t','yes','y','1') THEN true "
        f"WHEN lower(trim({c})) IN ('false','f','no','n','0') THEN false END"
    )


def _pad(c: str) -> str:
    return f"(CASE WHEN length(CAST({c} AS VARCHAR)) >= 2 THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), 2, '0') END)"


_FEEDS = {
    "sl_all": "hist_street_lights_all",
    "sl_one": "hist_street_lights_one",
    "rod": "hist_rodent",
    "graf": "hist_graffiti",
    "pot": "hist_potholes",
    "san": "hist_sanitation_code",
}

_LABELS = {
    "street_lights": "Street Light Out Complaint",
    "rodents": "Rodent Baiting/Rat Complaint",
    "graffiti": "Graffiti Removal Request",
    "potholes": "Pothole in Street Complaint",
    "sanitation_codes": "Sanitation Code Violation",
}

_M = ("street_lights", "rodents", "graffiti", "potholes", "sanitation_codes")

# Per-feed counts per (area, year), one CTE per old-system feed.
_FEED_COUNTS = ",\n".join(
    f"{alias} AS (SELECT area, yr AS year, count(*) AS n FROM (SELECT {_area('community_area')} AS area, "
    f"year({_ts('creation_date')}) AS yr FROM {table}) WHERE area IS NOT NULL AND yr IS NOT NULL GROUP BY 1, 2)"
    for alias, table in _FEEDS.items()
)

# Old-system rollup as the six-way inner join of the per-feed counts.
_HIST_INNER = f"""{_FEED_COUNTS},
hist AS (
  SELECT a.area, a.year, a.n + o.n AS street_lights, r.n AS rodents, g.n AS graffiti, p.n AS potholes, s.n AS sanitation_codes
  FROM sl_all a JOIN sl_one o USING (area, year) JOIN rod r USING (area, year)
  JOIN graf g USING (area, year) JOIN pot p USING (area, year) JOIN san s USING (area, year))"""

# Old-system rollup as a full outer join, missing feeds counting 0.
_HIST_OUTER = f"""{_FEED_COUNTS},
keys AS ({" UNION ".join(f"SELECT area, year FROM {a}" for a in _FEEDS)}),
hist AS (
  SELECT k.area, k.year,
    coalesce(a.n, 0) + coalesce(o.n, 0) AS street_lights, coalesce(r.n, 0) AS rodents, coalesce(g.n, 0) AS graffiti,
    coalesce(p.n, 0) AS potholes, coalesce(s.n, 0) AS sanitation_codes
  FROM keys k LEFT JOIN sl_all a USING (area, year) LEFT JOIN sl_one o USING (area, year)
  LEFT JOIN rod r USING (area, year) LEFT JOIN graf g USING (area, year) LEFT JOIN pot p USING (area, year)
  LEFT JOIN san s USING (area, year))"""

# Current-system counts of the five labels, legacy rows excluded.
_CURRENT = f"""cur AS (
  SELECT area, year, {", ".join(f"count(*) FILTER (WHERE sr_type = '{_LABELS[m]}') AS {m}" for m in _M)}
  FROM (SELECT {_area('community_area')} AS area, year({_ts('created_date')}) AS year, sr_type,
               {_flag('legacy_record')} AS legacy FROM service_requests)
  WHERE legacy = false AND area IS NOT NULL AND year IS NOT NULL
  GROUP BY 1, 2)"""

_SUM_BOTH = f"""yearly AS (
  SELECT {_pad('area')} || '_' || CAST(year AS VARCHAR) AS commarea_year,
         {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _M)}
  FROM (SELECT * FROM hist UNION ALL SELECT * FROM cur) GROUP BY area, year)"""

_YEARLY_CTE = f"WITH {_HIST_INNER},\n{_CURRENT},\n{_SUM_BOTH}\n"

_AREAS = f"""areas AS (
  SELECT community, {_area('area_number')} AS area FROM community_areas),
lookup AS (
  SELECT community, {_pad('max(area)')} AS commarea FROM areas
  WHERE community IS NOT NULL AND area IS NOT NULL GROUP BY community)"""

_MEASURE_COLS = ", ".join(f"CAST({m} AS BIGINT) AS {m}" for m in _M)

HISTORICAL_ROLLUP_SQL = f"""WITH {_HIST_INNER}
SELECT CAST(area AS VARCHAR) AS commarea, CAST(year AS INTEGER) AS year, {_MEASURE_COLS} FROM hist"""

HISTORICAL_ROLLUP_OUTER_SQL = f"""WITH {_HIST_OUTER}
SELECT CAST(area AS VARCHAR) AS commarea, CAST(year AS INTEGER) AS year, {_MEASURE_COLS} FROM hist"""

CURRENT_CATEGORY_COUNTS_SQL = f"""WITH {_CURRENT}
SELECT CAST(area AS VARCHAR) AS commarea, CAST(year AS INTEGER) AS year, {_MEASURE_COLS} FROM cur"""

YEARLY_COUNTS_SQL = _YEARLY_CTE + "SELECT * FROM yearly"

YEARLY_COUNTS_OUTER_SQL = f"WITH {_HIST_OUTER},\n{_CURRENT},\n{_SUM_BOTH}\nSELECT * FROM yearly"

YEARLY_COUNTS_BY_SOURCE_SQL = f"""WITH {_HIST_INNER},
{_CURRENT}
SELECT {_pad('area')} || '_' || CAST(year AS VARCHAR) AS commarea_year, 'historical' AS source, {_MEASURE_COLS} FROM hist
UNION ALL
SELECT {_pad('area')} || '_' || CAST(year AS VARCHAR) AS commarea_year, 'current' AS source, {_MEASURE_COLS} FROM cur"""

FEED_COUNTS_BY_YEAR_SQL = f"""WITH {_FEED_COUNTS}
{" UNION ALL ".join(
    f"SELECT '{table}' AS feed, CAST(area AS VARCHAR) AS commarea, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS requests FROM {alias}"
    for alias, table in _FEEDS.items())}"""

UPSERT_YEARLY_COUNTS_SQL = f"""WITH {_HIST_INNER},
{_CURRENT},
stored AS (SELECT {_pad('area')} || '_' || CAST(year AS VARCHAR) AS commarea_year, {_MEASURE_COLS} FROM hist),
updates AS (SELECT {_pad('area')} || '_' || CAST(year AS VARCHAR) AS commarea_year, {_MEASURE_COLS} FROM cur)
SELECT * FROM stored WHERE commarea_year NOT IN (SELECT commarea_year FROM updates)
UNION ALL SELECT * FROM updates"""

CITYWIDE_YEARLY_TOTALS_SQL = _YEARLY_CTE + f"""SELECT CAST(split_part(commarea_year, '_', 2) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS areas, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _M)}
FROM yearly GROUP BY 1"""

TOP_AREAS_BY_MEASURE_SQL = _YEARLY_CTE + f""", long AS (
  {" UNION ALL ".join(
      f"SELECT split_part(commarea_year, '_', 1) AS commarea, CAST(split_part(commarea_year, '_', 2) AS INTEGER) AS year, "
      f"'{m}' AS measure, {m} AS requests FROM yearly" for m in _M)}),
ranked AS (
  SELECT l.*, (SELECT count(*) FROM long g WHERE g.year = l.year AND g.measure = l.measure AND g.requests > l.requests) + 1 AS rnk
  FROM long l)
SELECT year, measure, commarea, CAST(requests AS BIGINT) AS requests, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 3 AND requests > 0"""

YEAR_OVER_YEAR_CHANGE_SQL = _YEARLY_CTE + f""", y AS (
  SELECT split_part(commarea_year, '_', 1) AS commarea, CAST(split_part(commarea_year, '_', 2) AS INTEGER) AS year, *
  FROM yearly)
SELECT cur.commarea, cur.year, {", ".join(f"CAST(cur.{m} - prev.{m} AS BIGINT) AS {m}" for m in _M)}
FROM y cur LEFT JOIN y prev ON prev.commarea = cur.commarea AND prev.year = cur.year - 1"""

REQUESTS_PER_CAPITA_SQL = _YEARLY_CTE + f""", pops AS (
  SELECT commarea, sum(CASE WHEN total_pop IS NULL OR total_pop = -666666666 THEN 0 ELSE total_pop END) AS population
  FROM census_blocks WHERE commarea IS NOT NULL GROUP BY commarea)
SELECT commarea_year, CAST({" + ".join(_M)} AS BIGINT) AS total_requests, CAST(population AS BIGINT) AS population,
  CASE WHEN population = 0 THEN NULL ELSE ({" + ".join(_M)}) * 1000.0 / population END AS requests_per_1000
FROM yearly JOIN pops ON TRY_CAST(split_part(commarea_year, '_', 1) AS BIGINT) = pops.commarea"""

AREA_LOOKUP_SQL = f"WITH {_AREAS}\nSELECT community, commarea FROM lookup"

LIST_NEIGHBOURHOODS_SQL = f"WITH {_AREAS}\nSELECT community AS neighbourhood FROM lookup"

AREA_CODE_CONFLICTS_SQL = f"""WITH {_AREAS}
SELECT community, list_sort(list(DISTINCT area)) AS codes, max(area) AS published_code
FROM areas WHERE community IS NOT NULL AND area IS NOT NULL
GROUP BY community HAVING count(DISTINCT area) >= 2"""

CENSUS_SUMS_BY_AREA_SQL = """SELECT commarea,
  CAST(sum(CASE WHEN agg_income IS NULL OR agg_income = -666666666 THEN 0 ELSE agg_income END) AS BIGINT) AS total_income,
  CAST(sum(CASE WHEN total_pop IS NULL OR total_pop = -666666666 THEN 0 ELSE total_pop END) AS BIGINT) AS total_pop,
  CAST(count(*) AS BIGINT) AS block_count
FROM census_blocks GROUP BY commarea"""

INCOME_BY_AREA_SQL = f"""WITH sums AS ({CENSUS_SUMS_BY_AREA_SQL}),
dims AS (SELECT community, {_area('area_number')} AS area FROM community_areas)
SELECT community AS community_name, sums.commarea, total_income, total_pop,
  TRY_CAST(CASE WHEN total_pop = 0 THEN NULL
       ELSE round(CAST(total_income AS DECIMAL(38,10)) / CAST(total_pop AS DECIMAL(38,10)), 0) END AS DECIMAL(10,0)) AS income_pc
FROM sums JOIN dims ON sums.commarea = dims.area WHERE sums.commarea IS NOT NULL"""

AREA_REPORT_SQL = _YEARLY_CTE + f""", {_AREAS}
SELECT l.community AS neighbourhood, CAST(split_part(y.commarea_year, '_', 2) AS INTEGER) AS year,
  {", ".join(f"CASE WHEN y.{m} = 0 THEN '-' ELSE CAST(y.{m} AS VARCHAR) END AS {m}" for m in _M)}
FROM lookup l JOIN yearly y ON starts_with(y.commarea_year, l.commarea || '_')"""

SCAN_AREA_YEARS_SQL = _YEARLY_CTE + f""", {_AREAS}
SELECT DISTINCT l.commarea, y.* FROM lookup l JOIN yearly y ON starts_with(y.commarea_year, l.commarea || '_')"""

LOOKUP_YEARLY_KEYS_SQL = _YEARLY_CTE + f""", {_AREAS},
wanted AS (SELECT commarea || '_' || CAST(y AS VARCHAR) AS commarea_year FROM lookup, range(2011, 2024) t(y))
SELECT * FROM yearly WHERE commarea_year IN (SELECT commarea_year FROM wanted)"""

SERVING_CELLS_SQL = _YEARLY_CTE + " UNION ALL ".join(
    f"SELECT commarea_year AS row_key, 'request:{m}' AS \"column\", CAST({m} AS BIGINT) AS value FROM yearly" for m in _M
)

CELLS_TO_YEAR_ROWS_SQL = _YEARLY_CTE + f"""SELECT commarea_year AS row_key, split_part(commarea_year, '_', 1) AS commarea,
  TRY_CAST(split_part(commarea_year, '_', 2) AS INTEGER) AS year, {_MEASURE_COLS} FROM yearly"""

UNKNOWN_AREA_CODES_SQL = f"""WITH known AS (SELECT DISTINCT {_area('area_number')} AS area FROM community_areas),
rows AS (
  SELECT 'service_requests' AS table_name, CAST({_area('community_area')} AS BIGINT) AS area FROM service_requests
  {"".join(f" UNION ALL SELECT '{t}', CAST({_area('community_area')} AS BIGINT) FROM {t}" for t in _FEEDS.values())}
  UNION ALL SELECT 'census_blocks', commarea FROM census_blocks)
SELECT table_name, area, CAST(count(*) AS BIGINT) AS rows FROM rows
WHERE area IS NOT NULL AND area NOT IN (SELECT area FROM known WHERE area IS NOT NULL)
GROUP BY 1, 2"""

LEGACY_LINK_CHECK_SQL = f"""WITH legacy AS (
  SELECT CAST(year({_ts('created_date')}) AS INTEGER) AS year, trim(legacy_sr_number) AS number
  FROM service_requests WHERE {_flag('legacy_record')} = true),
known AS ({" UNION ".join(f"SELECT service_request_number AS number FROM {t}" for t in _FEEDS.values())})
SELECT year, CAST(count(*) AS BIGINT) AS legacy_rows,
  CAST(count(*) FILTER (WHERE number IN (SELECT number FROM known)) AS BIGINT) AS linked,
  CAST(count(*) - count(*) FILTER (WHERE number IN (SELECT number FROM known)) AS BIGINT) AS unlinked
FROM legacy GROUP BY year"""

# Report validity: a JSON object with a non-empty string name and boolean-or-absent flags.
_DECODED = f"""msgs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", ts, value FROM report_messages),
decoded AS (
  SELECT "partition", "offset", ts, value,
    CASE WHEN json_valid(value) THEN
      (json_type(value) = 'OBJECT'
       AND coalesce(json_type(value, '$.neighbourhood'), '') = 'VARCHAR'
       AND json_extract_string(value, '$.neighbourhood') <> ''
       {"".join(f" AND coalesce(json_type(value, '$.{m}'), 'BOOLEAN') = 'BOOLEAN'" for m in _M)})
    ELSE false END AS ok
  FROM msgs)"""

_VALID_SELECT = f"""SELECT "partition", "offset", ts, json_extract_string(value, '$.neighbourhood') AS neighbourhood,
  {", ".join(f"coalesce(CAST(json_extract(value, '$.{m}') AS BOOLEAN), false) AS {m}" for m in _M)}
FROM decoded WHERE ok"""

DECODE_REPORTS_SQL = f"WITH {_DECODED}\n{_VALID_SELECT}"

REPORT_REJECTS_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", ts, value FROM decoded WHERE NOT ok"""

_VALID = f"""{_DECODED},
valid AS ({_VALID_SELECT})"""

UNKNOWN_REPORT_NAMES_SQL = f"""WITH {_VALID}, {_AREAS}
SELECT neighbourhood, CAST(count(*) AS BIGINT) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE neighbourhood NOT IN (SELECT community FROM lookup) GROUP BY neighbourhood"""

LATEST_REPORTS_STREAM_SQL = f"""WITH {_VALID}
SELECT neighbourhood, {", ".join(f"arg_max({m}, (ts, \"partition\", \"offset\")) AS {m}" for m in _M)}
FROM valid GROUP BY neighbourhood"""

_INCREMENTS = f"""increments AS (
  SELECT l.commarea || '_' || CAST(year(v.ts) AS VARCHAR) AS commarea_year,
    {", ".join(f"CAST(count(*) FILTER (WHERE v.{m}) AS BIGINT) AS {m}" for m in _M)}
  FROM valid v JOIN lookup l ON v.neighbourhood = l.community GROUP BY 1)"""

REPORT_INCREMENTS_STREAM_SQL = f"WITH {_VALID}, {_AREAS}, {_INCREMENTS}\nSELECT * FROM increments"

LIVE_COUNTS_SQL = (
    f"WITH {_HIST_INNER},\n{_CURRENT},\n{_SUM_BOTH}, {_VALID}, {_AREAS}, {_INCREMENTS}\n"
    f"SELECT commarea_year, {', '.join(f'CAST(sum({m}) AS BIGINT) AS {m}' for m in _M)} "
    "FROM (SELECT * FROM yearly UNION ALL SELECT * FROM increments) GROUP BY commarea_year"
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "historical_rollup": HISTORICAL_ROLLUP_SQL,
        "historical_rollup_outer": HISTORICAL_ROLLUP_OUTER_SQL,
        "current_category_counts": CURRENT_CATEGORY_COUNTS_SQL,
        "yearly_counts": YEARLY_COUNTS_SQL,
        "yearly_counters": YEARLY_COUNTS_SQL,
        "batch_layer_build": YEARLY_COUNTS_SQL,
        "yearly_counts_outer": YEARLY_COUNTS_OUTER_SQL,
        "yearly_counts_by_source": YEARLY_COUNTS_BY_SOURCE_SQL,
        "feed_counts_by_year": FEED_COUNTS_BY_YEAR_SQL,
        "upsert_yearly_counts": UPSERT_YEARLY_COUNTS_SQL,
        "citywide_yearly_totals": CITYWIDE_YEARLY_TOTALS_SQL,
        "top_areas_by_measure": TOP_AREAS_BY_MEASURE_SQL,
        "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
        "requests_per_capita": REQUESTS_PER_CAPITA_SQL,
        "area_lookup": AREA_LOOKUP_SQL,
        "list_neighbourhoods": LIST_NEIGHBOURHOODS_SQL,
        "area_code_conflicts": AREA_CODE_CONFLICTS_SQL,
        "census_sums_by_area": CENSUS_SUMS_BY_AREA_SQL,
        "income_by_area": INCOME_BY_AREA_SQL,
        "area_report": AREA_REPORT_SQL,
        "scan_area_years": SCAN_AREA_YEARS_SQL,
        "lookup_yearly_keys": LOOKUP_YEARLY_KEYS_SQL,
        "serving_cells": SERVING_CELLS_SQL,
        "cells_to_year_rows": CELLS_TO_YEAR_ROWS_SQL,
        "unknown_area_codes": UNKNOWN_AREA_CODES_SQL,
        "legacy_link_check": LEGACY_LINK_CHECK_SQL,
        "decode_reports": DECODE_REPORTS_SQL,
        "report_rejects": REPORT_REJECTS_SQL,
        "unknown_report_names": UNKNOWN_REPORT_NAMES_SQL,
        "latest_reports_stream": LATEST_REPORTS_STREAM_SQL,
        "report_increments_stream": REPORT_INCREMENTS_STREAM_SQL,
        "live_counts": LIVE_COUNTS_SQL,
    }
