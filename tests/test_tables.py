"""Named tables, keyed tables in buckets, and what their reads touch. Rows are made up for the tests."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from table_helpers import as_bag, data_dir, duck_over

from civicflow.functions.measures import MEASURES
from civicflow.plans import analytics, batch, catalog, serving
from civicflow.sources.landed import csv_scan, files_by_line_breaks
from civicflow.sources.layouts import COMMUNITY_AREAS, LAYOUTS
from civicflow.sources.staging import staged
from civicflow.sources.tables import TableStore, default_root
from civicflow.streaming import speed_layer


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_of_a_cluster_lie_in_its_warehouse():
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": "file:/mnt/warehouse"}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert default_root(session) == "file:/mnt/warehouse/civicflow"


def test_intermediate_texts_take_less_disk_than_with_the_default_codec(spark, tmp_path):
    size = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    # Made-up lines of numbers, which hardly repeat.
    texts = spark.range(20_000, numPartitions=1).select(F.concat_ws(" ", *[F.abs(F.xxhash64("id", F.lit(i))).cast("string") for i in range(4)]).alias("text"))
    texts.write.parquet(f"{tmp_path}/plain")
    kept = staged(texts)
    assert kept.count() == 20_000 and size(kept) < 0.8 * size(spark.read.parquet(f"{tmp_path}/plain"))


def test_buckets_without_updates_keep_their_files(spark, store):
    table = store.keyed("t", "k", buckets=8)
    files = lambda: {b: sorted(os.listdir(f"{table.path}/{b}")) for b in os.listdir(table.path) if b.startswith("bucket=")}
    table.publish(spark.range(200).select(F.concat(F.lit("k"), "id").alias("k"), F.col("id").alias("n")))
    before = files()
    table.publish(spark.createDataFrame([("k7", -7)], "k string, n long"))
    assert len(before) == 8 and sum(before[b] != now for b, now in files().items()) == 1
    assert as_bag(table.read().collect()) == as_bag([(f"k{i}", -7 if i == 7 else i) for i in range(200)])


def test_a_lookup_reads_one_bucket_and_a_prefix_reaches_the_files(spark, store):
    table = store.keyed("t", "k", buckets=8, bloom=True)
    table.publish(spark.range(2000).select(F.concat_ws("_", F.col("id") % 90, "id").alias("k"), F.col("id").alias("n")))
    found = table.lookup("7_187")
    assert [tuple(r) for r in found.collect()] == [("7_187", 187)] and table.lookup("7_188").count() == table.lookup(None).count() == 0
    assert "PartitionFilters: [isnotnull(bucket" in plan_of(found) and "EqualTo(k,7_187)" in plan_of(found)
    scan = table.starting_with("7_")
    assert "StringStartsWith(k,7_)" in plan_of(scan) and scan.count() == len(range(7, 2000, 90))


def test_newer_versions_replace_older_ones_in_any_order(spark, store):
    table = store.keyed("t", "k")
    rows = lambda *r: spark.createDataFrame(list(r), "k string, version int, n int")
    table.merge(rows(("a", 2, 1), ("a", 3, 2), ("b", None, 3)), newest_by=["version"])
    table.merge(rows(("a", 1, 4), ("b", 0, 5), ("c", 1, 6)), newest_by=["version"])
    assert as_bag(table.read().collect()) == as_bag([("a", 3, 2), ("b", 0, 5), ("c", 1, 6)])


def test_a_failed_write_leaves_the_old_rows_readable(spark, store):
    store.overwrite(spark.range(5), "part/t")
    with pytest.raises(Exception):
        store.overwrite(spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id")), "part/t")
    assert store.read("part/t").count() == 5
    store.overwrite(spark.range(7), "part/t")
    assert spark.table(store.name("part/t")).count() == 7
    store.overwrite(spark.range(3).withColumn("more", F.lit("x")), "part/t")
    assert store.read("part/t").columns == ["id", "more"]


def test_jobs_read_tables_by_name_in_another_format(spark, tmp_path):
    """The same counts from a folder and from a database of ORC tables."""
    named = TableStore(spark, str(tmp_path / "orc"), fmt="orc", database="landed_as_orc")
    for name in LAYOUTS:
        named.overwrite(spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet"), name)
    expected = batch.yearly_counts_frame(spark, data_dir("sf0.001")).collect()
    assert as_bag(batch.yearly_counts_frame(spark, "landed_as_orc").collect()) == as_bag(expected) != []


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, tmp_path):
    header = ",".join(COMMUNITY_AREAS.names)
    line = lambda i, name: f'"MULTI ""{i}""",0,0,0,{i},{i},"{name}",{i},1.5,2.5'
    folder = tmp_path / "with blank"
    folder.mkdir()
    (folder / "plain.csv").write_text("\n".join([header, *[line(i, "A, B") for i in range(20_000)]]))
    (folder / "broken.csv").write_text("\n".join([header, line(1, "TWO\nLINES"), line(2, "")]))
    plain, broken = files_by_line_breaks(spark, str(folder))
    assert [os.path.basename(f) for f in plain] == ["plain.csv"] and [os.path.basename(f) for f in broken] == ["broken.csv"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        rows = csv_scan(spark, str(folder), COMMUNITY_AREAS)
        assert rows.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    names = rows.groupBy("community").count().collect()
    assert as_bag(names) == as_bag([("A, B", 20_000), ("TWO\nLINES", 1), (None, 1)])


def test_one_neighbourhood_is_answered_as_in_the_whole_report(spark):
    folder = data_dir("sf0.001")
    whole: dict = {}
    for row in serving.area_report(spark, folder).collect():
        whole.setdefault(row.neighbourhood, []).append(tuple(row))
    for name in [*sorted(whole)[:3], "nowhere", None]:
        assert [tuple(r) for r in serving.neighbourhood_report(spark, folder, name).collect()] == whole.get(name, [])
    request = spark.read.parquet(f"{folder}/service_requests.parquet").first().sr_number
    analytics.current_requests_latest_version(spark, folder)
    assert [r.sr_number for r in analytics.request_by_number(spark, folder, request).collect()] == [request]


def test_catalog_names_every_table(spark):
    folder = data_dir("sf0.001")
    got = catalog.catalog_build(spark, folder).collect()
    assert as_bag(catalog.catalog_build(spark, folder).collect()) == as_bag(got)
    tables = {r.table_name: r.rows_total for r in got}
    assert len(tables) == 13 and len(got) == len({(r.table_name, r.column_name) for r in got})
    con = duck_over(folder)
    assert all(tables[name] == con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0] for name in LAYOUTS)
    types = {(r.table_name, r.column_name): (r.position, r.column_type) for r in got}
    assert types["yearly_counts", "commarea_year"] == (1, "string") and types["yearly_counters", MEASURES[-1]] == (6, "bigint")


def test_application_counts_batch_and_submissions(spark):
    folder = data_dir("sf0.001")
    got = speed_layer.application_build(spark, folder).collect()
    assert as_bag(speed_layer.application_build(spark, folder).collect()) == as_bag(got)
    codes = {r.community: r.commarea for r in batch.area_lookup_frame(spark, folder).collect()}
    totals = {r[0]: list(r)[1:] for r in batch.yearly_counts_frame(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/report_submissions.parquet").collect():
        if r.neighbourhood in codes:
            key = f"{codes[r.neighbourhood]}_{r.submitted_at.year}"
            totals[key] = [n + bool(r[m]) for n, m in zip(totals.get(key, [0] * 5), MEASURES)]
    expected = [(name, int(k[-4:]), *[str(n) if n else "-" for n in v]) for name, c in codes.items() for k, v in totals.items() if k[:-5] == c]
    assert as_bag(got) == as_bag(expected) != []


def test_files_with_line_breaks_in_fields_are_told_apart(spark, tmp_path):
    """Made-up exports; quotes that are doubled, empty fields, blank lines and letters of several bytes do not mislead."""
    files = {
        "plain": 'a,b\n"é, ""ü""",""\n\nŌ,"x"\n"""",1\n',
        "broken": 'a,b\n1,"é\nü"\n2,x\n',
        "broken in a quote": 'a,b\n1,"""é\n"""\n',
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    found = files_by_line_breaks(spark, str(tmp_path))
    plain, broken = (sorted(os.path.basename(f) for f in part) for part in found)
    assert (plain, broken) == (["plain.csv"], ["broken in a quote.csv", "broken.csv"])
