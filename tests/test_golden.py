"""Hand-worked cases for the rollups, the income query and the serving reads.

The rows are made up for these tests; expected results were worked out by
hand from the rules each job follows.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators import dimensions, serving, tallies
from civicflow.operators.conform import conform
from civicflow.sources.layouts import COMMUNITY_AREAS, HISTORICAL_FEEDS, LAYOUTS, SERVICE_REQUESTS
from civicflow.plans.serving import area_report_rows, report_for_names

from table_helpers import as_bag

LABELS = {
    1: "Street Light Out Complaint",
    2: "Rodent Baiting/Rat Complaint",
    3: "Graffiti Removal Request",
    4: "Pothole in Street Complaint",
    5: "Sanitation Code Violation",
}


def text_frame(spark, layout, rows):
    return spark.createDataFrame(
        [tuple(r.get(n) for n in layout.names) for r in rows], layout.text_schema
    )


def areas_frame(spark):
    rows = [("3", "NORTH"), ("3", "NORTH"), ("30", "SOUTH"), ("41", "HYDE PARK"), ("77", "QUIET")]
    return conform(
        text_frame(spark, COMMUNITY_AREAS, [{"area_number": a, "community": c, "geom": "POLYGON"} for a, c in rows]),
        COMMUNITY_AREAS,
    )


# Rows per historical feed: (area, year) -> counts in feed order all, one, rodent, graffiti, potholes, sanitation.
HIST_PLAN = {
    ("3", 2017): (1, 1, 1, 1, 1, 1),
    ("3", 2018): (2, 1, 1, 3, 1, 2),
    ("30", 2018): (1, 1, 0, 4, 1, 1),
    ("0", 2018): (1, 1, 1, 1, 1, 1),
    (None, 2018): (1, 1, 1, 1, 1, 1),
    ("3", None): (1, 1, 1, 1, 1, 1),
}
FEED_ORDER = ["hist_street_lights_all", "hist_street_lights_one", "hist_rodent", "hist_graffiti", "hist_potholes",
              "hist_sanitation_code"]

CURRENT_PLAN = [
    ("3", "2018-12-31 23:59:59", 1, "false", "false"),
    ("3", "2018-12-20T00:00:00.000", 3, "true", "false"),
    ("3", "2019-01-01 00:00:00", 2, "false", "true"),
    ("3", "2019-05-01T00:00:00.000", 4, None, "false"),
    ("30", "2019-06-01T00:00:00.000", "Other", "false", "false"),
    ("41", "2019-06-01T00:00:00.000", 5, "false", "false"),
    ("41", "2019-06-02T00:00:00.000", "graffiti removal request", "false", "false"),
    ("41", "2019-07-01T00:00:00.000", 4, "false", "false"),
    ("41", "2019-07-02T00:00:00.000", 3, "false", "false"),
    (None, "2019-06-01T00:00:00.000", 4, "false", "false"),
    ("41", None, 4, "false", "false"),
]


def golden_inputs(spark):
    feeds = {}
    for feed in HISTORICAL_FEEDS:
        rows = []
        for (area, year), counts in HIST_PLAN.items():
            for i in range(counts[FEED_ORDER.index(feed.name)]):
                rows.append(
                    {
                        "community_area": area,
                        "creation_date": None if year is None else f"{year}-06-01T00:00:00.000",
                        "service_request_number": f"{feed.name}-{area}-{year}-{i}",
                    }
                )
        feeds[feed.name] = conform(text_frame(spark, feed, rows), feed)
    current_rows = []
    for i, (area, created, label, legacy, dup) in enumerate(CURRENT_PLAN):
        current_rows.append(
            {
                "sr_number": f"SR19-{i:08d}",
                "community_area": area,
                "created_date": created,
                "sr_type": LABELS.get(label, label),
                "legacy_record": legacy,
                "duplicate": dup,
            }
        )
    current = conform(text_frame(spark, SERVICE_REQUESTS, current_rows), SERVICE_REQUESTS)
    return current, feeds


EXPECTED_YEARLY = [
    ("00_2018", 2, 1, 1, 1, 1),
    ("03_2017", 2, 1, 1, 1, 1),
    ("03_2018", 4, 1, 3, 1, 2),
    ("03_2019", 0, 1, 0, 0, 0),
    ("30_2019", 0, 0, 0, 0, 0),
    ("41_2019", 0, 0, 1, 1, 1),
]


def test_yearly_counts_golden(spark):
    current, feeds = golden_inputs(spark)
    tally = tallies.area_year_tallies(current, feeds)
    assert as_bag(tallies.by_key(tallies.combined_counts(tally)).collect()) == as_bag(EXPECTED_YEARLY)


def test_historical_rollup_inner_and_outer(spark):
    _, feeds = golden_inputs(spark)
    tally = tallies.area_year_tallies(None, feeds)
    inner = as_bag(tallies.by_commarea(tallies.historical_counts(tally, "inner")).collect())
    assert inner == as_bag([("0", 2018, 2, 1, 1, 1, 1), ("3", 2017, 2, 1, 1, 1, 1), ("3", 2018, 3, 1, 3, 1, 2)])
    outer = as_bag(tallies.by_commarea(tallies.historical_counts(tally, "outer")).collect())
    assert ("30", 2018, 2, 0, 4, 1, 1) in outer
    assert len(outer) == 4


def test_by_source_sums_to_combined(spark):
    current, feeds = golden_inputs(spark)
    tally = tallies.area_year_tallies(current, feeds)
    summed = tallies.by_source(tally).groupBy("commarea_year").agg(
        *[F.sum(m).alias(m) for m in ("street_lights", "rodents", "graffiti", "potholes", "sanitation_codes")]
    )
    assert as_bag(summed.collect()) == as_bag(EXPECTED_YEARLY)


def test_income_golden(spark):
    census = spark.createDataFrame(
        [(1, 3, 100, 30), (2, 3, -666666666, 10), (3, 30, 500, -666666666), (4, 41, 90, 20), (5, 41, None, 20),
         (6, 99, 10, 1)],
        "block_id bigint, commarea bigint, agg_income bigint, total_pop bigint",
    )
    rows = dimensions.order_by_ratio(dimensions.income_by_area(census, areas_frame(spark))).collect()
    got = [(r.community_name, r.commarea, r.total_income, r.total_pop, None if r.income_pc is None else int(r.income_pc))
           for r in rows]
    assert got == [
        ("SOUTH", 30, 500, 0, None),
        ("HYDE PARK", 41, 90, 40, 2),
        ("NORTH", 3, 100, 40, 3),
        ("NORTH", 3, 100, 40, 3),
    ]


def test_lookup_and_report_golden(spark):
    current, feeds = golden_inputs(spark)
    yearly = tallies.by_key(tallies.combined_counts(tallies.area_year_tallies(current, feeds)))
    lookup = dimensions.area_lookup(areas_frame(spark))
    assert as_bag(lookup.collect()) == as_bag(
        [("HYDE PARK", "41"), ("NORTH", "03"), ("QUIET", "77"), ("SOUTH", "30")]
    )
    names = spark.createDataFrame([("NORTH",), ("SOUTH",), ("QUIET",), ("north",), ("NOWHERE",)], "neighbourhood string")
    report = [tuple(r) for r in report_for_names(names, lookup, yearly).collect()]
    assert report == [
        ("NORTH", 2017, "2", "1", "1", "1", "1"),
        ("NORTH", 2018, "4", "1", "3", "1", "2"),
        ("NORTH", 2019, "-", "1", "-", "-", "-"),
        ("SOUTH", 2019, "-", "-", "-", "-", "-"),
    ]
    assert area_report_rows(lookup, yearly).count() == 5


def test_upsert_and_prefix_scan(spark):
    schema = "commarea_year string, street_lights bigint, rodents bigint, graffiti bigint, potholes bigint, sanitation_codes bigint"
    stored = spark.createDataFrame([(k, *v) for k, *v in EXPECTED_YEARLY] + [("123_2019", 1, 1, 1, 1, 1)], schema)
    updates = spark.createDataFrame([("03_2019", 9, 9, 9, 9, 9), ("77_2020", 1, 0, 0, 0, 0)], schema)
    merged = serving.merge_keyed(stored, updates, "commarea_year")
    got = {r.commarea_year: r for r in merged.collect()}
    assert len(got) == 8
    assert got["03_2019"].street_lights == 9
    assert got["03_2018"].street_lights == 4
    again = serving.merge_keyed(merged, updates, "commarea_year")
    assert as_bag(again.collect()) == as_bag(merged.collect())
    codes = spark.createDataFrame([("12",), ("03",)], "commarea string")
    keys = {r.commarea_year for r in serving.prefix_scan(merged, codes).collect()}
    assert "123_2019" not in keys
    assert keys == {"03_2017", "03_2018", "03_2019"}


def test_cells_round_trip(spark):
    schema = "commarea_year string, street_lights bigint, rodents bigint, graffiti bigint, potholes bigint, sanitation_codes bigint"
    yearly = spark.createDataFrame([(k, *v) for k, *v in EXPECTED_YEARLY], schema)
    cells = serving.rows_to_cells(yearly)
    assert cells.count() == 5 * len(EXPECTED_YEARLY)
    back = serving.cells_to_rows(cells).select("row_key", "street_lights", "rodents", "graffiti", "potholes",
                                               "sanitation_codes")
    assert as_bag(back.collect()) == as_bag(EXPECTED_YEARLY)
    maps = {r.row_key: r.cells for r in serving.cells_to_map(cells).collect()}
    assert maps["03_2018"] == {
        "request:street_lights": 4, "request:rodents": 1, "request:graffiti": 3, "request:potholes": 1,
        "request:sanitation_codes": 2,
    }


def test_layouts_are_complete():
    assert len(LAYOUTS["service_requests"].names) == 37
    assert [len(f.names) for f in HISTORICAL_FEEDS] == [15, 15, 20, 18, 19, 16]
