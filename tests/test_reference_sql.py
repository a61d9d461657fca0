"""Each job with reference SQL returns exactly what the SQL returns, over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from civicflow.plans import analytics, batch, serving
from civicflow.plans.reference_sql import reference_sql
from civicflow.streaming import speed_layer

from table_helpers import as_bag, data_dir, duck_over

JOBS = {
    "historical_rollup": batch.historical_rollup,
    "historical_rollup_outer": batch.historical_rollup_outer,
    "current_category_counts": batch.current_category_counts,
    "yearly_counts": batch.yearly_counts,
    "yearly_counters": batch.yearly_counters,
    "batch_layer_build": batch.batch_layer_build,
    "yearly_counts_outer": batch.yearly_counts_outer,
    "yearly_counts_by_source": batch.yearly_counts_by_source,
    "feed_counts_by_year": batch.feed_counts_by_year,
    "upsert_yearly_counts": serving.upsert_yearly_counts,
    "citywide_yearly_totals": analytics.citywide_yearly_totals,
    "top_areas_by_measure": analytics.top_areas_by_measure,
    "year_over_year_change": analytics.year_over_year_change,
    "requests_per_capita": analytics.requests_per_capita,
    "area_lookup": batch.area_lookup,
    "list_neighbourhoods": serving.list_neighbourhoods,
    "area_code_conflicts": batch.area_code_conflicts,
    "census_sums_by_area": batch.census_sums_by_area,
    "income_by_area": batch.income_by_area,
    "area_report": serving.area_report,
    "scan_area_years": serving.scan_area_years,
    "lookup_yearly_keys": serving.lookup_yearly_keys,
    "serving_cells": serving.serving_cells,
    "cells_to_year_rows": serving.cells_to_year_rows,
    "unknown_area_codes": batch.unknown_area_codes,
    "legacy_link_check": analytics.legacy_link_check,
    "decode_reports": speed_layer.decode_reports,
    "report_rejects": speed_layer.report_rejects,
    "unknown_report_names": speed_layer.unknown_report_names,
    "latest_reports_stream": speed_layer.latest_reports_stream,
    "report_increments_stream": speed_layer.report_increments_stream,
    "live_counts": speed_layer.live_counts,
}

# The scale folders, plus a small folder of tables with nulls, repeated rows and
# repeated keys when one sits beside them.
FOLDERS = ["sf0.01", "sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = as_bag(JOBS[name](spark, folder).collect())
    expected = as_bag(duck.sql(reference_sql()[name]).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def test_income_rows_are_ordered(spark):
    rows = batch.income_by_area(spark, data_dir("sf0.01")).collect()
    ratios = [None if r.total_pop == 0 else r.total_income / r.total_pop for r in rows]
    nulls = [r for r in ratios if r is None]
    assert ratios[: len(nulls)] == nulls
    rest = ratios[len(nulls):]
    assert rest == sorted(rest)


def test_report_rows_ascend_by_year_within_name(spark):
    rows = serving.area_report(spark, data_dir("sf0.01")).collect()
    pairs = [(r.neighbourhood, r.year) for r in rows]
    assert pairs == sorted(pairs)
