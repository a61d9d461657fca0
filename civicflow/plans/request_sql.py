"""Reference SQL for DuckDB for the request-level jobs, over views of the landed tables."""

from __future__ import annotations

from civicflow.plans.reference_sql import _FEEDS, _LABELS, _M, _area, _flag, _pad, _ts


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


_MEASURE_OF = {"sl_all": "street_lights", "sl_one": "street_lights", "rod": "rodents", "graf": "graffiti", "pot": "potholes", "san": "sanitation_codes"}
_PLACE = f"{_area('community_area')} AS area, {_area('ward')} AS ward, {_double('latitude')} AS latitude, {_double('longitude')} AS longitude"
_OLD = " UNION ".join(
    f"SELECT '{table}' AS source, service_request_number AS request_number, '{_MEASURE_OF[k]}' AS measure, status, "
    f"{_ts('creation_date')} AS created, {_ts('completion_date')} AS closed, {_PLACE} FROM {table}"
    for k, table in _FEEDS.items()
)
_LABEL_CASE = "CASE sr_type " + " ".join(f"WHEN '{label}' THEN '{m}'" for m, label in _LABELS.items()) + " END"

_UNIFIED = f"""old AS ({_OLD}),
cur AS (SELECT sr_number, sr_type, status, {_ts('created_date')} AS created, {_ts('closed_date')} AS closed, {_PLACE},
  {_ts('last_modified_date')} AS version, {_flag('legacy_record')} AS legacy, trim(legacy_sr_number) AS old_number FROM service_requests),
links AS (SELECT DISTINCT sr_number, old_number FROM cur WHERE legacy AND old_number IN (SELECT request_number FROM old)),
latest AS (SELECT * FROM cur QUALIFY rank() OVER (PARTITION BY sr_number ORDER BY version DESC NULLS LAST) = 1),
new AS (SELECT sr_number, max(sr_type) AS sr_type, max(status) AS status, max(created) AS created, max(closed) AS closed,
  max(area) AS area, max(ward) AS ward, max(latitude) AS latitude, max(longitude) AS longitude FROM latest
  WHERE sr_number NOT IN (SELECT sr_number FROM links) GROUP BY sr_number),
unified AS (
  SELECT old.*, (SELECT count(*) FROM links WHERE old_number = request_number) AS migrated_copies FROM old
  UNION ALL
  SELECT 'service_requests', sr_number, {_LABEL_CASE}, status, created, closed, area, ward, latitude, longitude, 0 FROM new)"""

UNIFIED_REQUESTS_SQL = f"WITH {_UNIFIED} SELECT * FROM unified"

OPEN_REQUESTS_BY_MONTH_SQL = f"""WITH {_UNIFIED},
used AS (SELECT area, measure, date_trunc('month', created)::DATE AS opened, date_trunc('month', closed)::DATE AS closed FROM unified
  WHERE measure IS NOT NULL AND area IS NOT NULL AND created IS NOT NULL AND (closed IS NOT NULL OR status LIKE 'Open%')),
spans AS (SELECT area, measure, min(opened) AS first, (SELECT max(opened) FROM used) AS last FROM used GROUP BY 1, 2),
months AS (SELECT area, measure, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month FROM spans)
SELECT area, measure, month, count(*) FILTER (opened = month),
  count(*) FILTER (opened <= month AND (closed IS NULL OR closed > month))
FROM months JOIN used USING (area, measure) GROUP BY area, measure, month"""

_WARD_COUNTS = ",\n".join(
    f"{k} AS (SELECT {_area('ward')} AS ward, year({_ts('creation_date')}) AS year, count(*) AS n FROM {table} GROUP BY 1, 2)"
    for k, table in _FEEDS.items()
)
YEARLY_COUNTS_BY_WARD_SQL = f"""WITH {_WARD_COUNTS},
both_systems AS (
  SELECT ward, year, a.n + o.n AS street_lights, rod.n AS rodents, graf.n AS graffiti, pot.n AS potholes, san.n AS sanitation_codes
  FROM sl_all a JOIN sl_one o USING (ward, year) JOIN rod USING (ward, year) JOIN graf USING (ward, year)
  JOIN pot USING (ward, year) JOIN san USING (ward, year)
  UNION ALL
  SELECT {_area('ward')}, year({_ts('created_date')}), {', '.join(f"count(*) FILTER (sr_type = '{_LABELS[m]}')" for m in _M)}
  FROM service_requests WHERE NOT {_flag('legacy_record')} GROUP BY 1, 2)
SELECT {_pad('ward')} || '_' || lpad(year::VARCHAR, 4, '0'), {', '.join(f'sum({m})::BIGINT' for m in _M)}
FROM both_systems WHERE ward IS NOT NULL AND year IS NOT NULL GROUP BY ward, year"""

_YEARS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, {_area('community_area')} AS area, year({_ts('creation_date')}) AS year FROM {table}" for table in _FEEDS.values()
)
YEARLY_COUNTS_AUDIT_SQL = f"""WITH old AS ({_YEARS}),
complete AS (SELECT area, year FROM old GROUP BY 1, 2 HAVING count(DISTINCT source) = 6),
cur AS (SELECT sr_type, {_area('community_area')} AS area, year({_ts('created_date')}) AS year, {_flag('legacy_record')} AS legacy FROM service_requests)
SELECT source, CASE WHEN area IS NULL THEN 'no_area' WHEN year IS NULL THEN 'no_year'
  WHEN (area, year) NOT IN (SELECT (area, year) FROM complete WHERE area IS NOT NULL AND year IS NOT NULL) THEN 'not_in_all_feeds' ELSE 'counted' END AS outcome,
  year::INT, count(*) FROM old GROUP BY ALL
UNION ALL
SELECT 'service_requests', CASE WHEN legacy THEN 'legacy' WHEN legacy IS NULL THEN 'no_legacy_flag' WHEN area IS NULL THEN 'no_area'
  WHEN year IS NULL THEN 'no_year' WHEN {_LABEL_CASE} IS NOT NULL THEN 'counted'
  WHEN lower(trim(sr_type)) IN ({', '.join(f"'{x.lower()}'" for x in _LABELS.values())}) THEN 'label_variant' ELSE 'other_type' END, year::INT, count(*)
FROM cur GROUP BY ALL"""

SERVICE_BY_INCOME_SQL = f"""WITH {_UNIFIED},
sums AS (SELECT commarea, sum(CASE WHEN agg_income = -666666666 THEN 0 ELSE agg_income END) AS income,
  sum(CASE WHEN total_pop = -666666666 THEN 0 ELSE total_pop END)::BIGINT AS pop FROM census_blocks GROUP BY 1),
areas AS (SELECT commarea, pop, ceil(5 * row_number() OVER (ORDER BY income / pop, commarea) / count(*) OVER ())::INT AS fifth
  FROM sums WHERE pop > 0 AND commarea IN (SELECT {_area('area_number')} FROM community_areas)),
people AS (SELECT fifth, measure, count(*) AS areas, sum(pop)::BIGINT AS population
  FROM areas, (SELECT unnest([{', '.join(f"'{m}'" for m in _M)}]) AS measure) GROUP BY 1, 2),
asked AS (SELECT fifth, measure, count(*) AS n,
  quantile_disc(CASE WHEN closed >= created THEN date_diff('microsecond', created, closed) END, 0.5) / 3.6e9 AS median
  FROM unified JOIN areas ON area = commarea WHERE measure IS NOT NULL GROUP BY 1, 2)
SELECT fifth, measure, areas, population, coalesce(n, 0), coalesce(n, 0) * 1000 / population, median
FROM people LEFT JOIN asked USING (fifth, measure)"""

ALREADY_REPORTED_NEARBY_SQL = f"""WITH {_UNIFIED},
used AS (SELECT * FROM unified WHERE measure IS NOT NULL AND created IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
found AS (SELECT r.source, r.request_number, r.measure, r.created, e.source AS s, e.request_number AS n, e.created AS c
  FROM used r JOIN used e ON r.measure = e.measure AND e.created < r.created AND abs(e.latitude - r.latitude) < 0.001
  WHERE (e.closed > r.created OR (e.closed IS NULL AND e.status LIKE 'Open%')) AND 2 * 6371000 * asin(sqrt(
    sin(radians(e.latitude - r.latitude) / 2) ** 2
    + cos(radians(e.latitude)) * cos(radians(r.latitude)) * sin(radians(e.longitude - r.longitude) / 2) ** 2)) <= 100)
SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY source, request_number ORDER BY c, s, n) = 1"""
