"""Landing files, stored tables, partition refresh and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.plans import incremental, warehouse
from chatmart.sources import csv_landing
from chatmart.sources.catalog import publish_view, store_table, table_location
from chatmart.sources.export_text import read_export_lines
from tests.compare import spark_rows
from tests.conftest import data_dir

T = dt.datetime


def test_chats_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up messages with quoting, spaces, line breaks and non-ASCII text.
    rows = [
        (T(2024, 1, 1, 8, 0), " Ann ", 'say "hi", ok'),
        (T(2024, 1, 1, 8, 1), None, "line one\nline two\r\nthree"),
        (T(2024, 1, 1, 8, 2), "René", "\t tab and trailing space "),
        (T(2024, 1, 1, 8, 3), "Bo", None),
        (T(2024, 1, 1, 8, 3), "Bo", None),
        (T(2024, 1, 1, 8, 4), "+1 555 0100", "emoji 😂 and  nbsp, U+2028 end"),
    ]
    chats = spark.createDataFrame(rows, schemas.CHATS)
    path = os.path.join(scratch_dir, "chats_csv")
    csv_landing.write_chats_csv(chats, path)
    csv_landing.write_chats_csv(chats, path)
    assert spark_rows(csv_landing.read_chats_csv(spark, path)) == spark_rows(chats)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "timestamp,sender,message"


def test_calendar_csv_round_trip(spark, scratch_dir):
    holidays = spark.createDataFrame([(dt.date(2024, 1, 1), 'Day, "one"')], schemas.HOLIDAYS)
    calendar = dims.landing_calendar(spark, holidays, "2024-01-01", "2024-01-10")
    path = os.path.join(scratch_dir, "cal_csv")
    csv_landing.write_calendar_csv(calendar, path)
    assert spark_rows(csv_landing.read_calendar_csv(spark, path)) == spark_rows(calendar)


def test_refresh_rewrites_only_touched_partitions(spark, scratch_dir):
    cal = dims.landing_calendar(
        spark, spark.createDataFrame([], schemas.HOLIDAYS), "2024-01-01", "2024-01-31"
    )
    first = spark.createDataFrame(
        [(T(2024, 1, 1, 9), "a", "x y"), (T(2024, 1, 2, 9), "b", "y"), (T(2019, 1, 1, 9), "c", "z")], schemas.CHATS
    )
    batch = spark.createDataFrame([(T(2024, 1, 2, 10), "b", "y y"), (T(2030, 1, 1, 9), "c", "z")], schemas.CHATS)
    location = os.path.join(scratch_dir, "fwc")
    out = incremental.first_load_then_refresh(spark, first, batch, cal, location, "warehouse.test_fwc")
    kept = os.path.join(table_location(spark, "warehouse.test_fwc").removeprefix("file:"), "date_key=2024-01-01")
    before = os.path.getmtime(kept)
    counts = {(r.date_key, r.sender, r.word): r["count"] for r in out.collect()}
    assert counts == {
        (dt.date(2024, 1, 1), "a", "x"): 1,
        (dt.date(2024, 1, 1), "a", "y"): 1,
        (dt.date(2024, 1, 2), "b", "y"): 3,
        (None, "c", "z"): 2,
    }
    incremental.refresh_word_fact(spark, first.unionByName(batch), batch, dims.dim_date(cal), "warehouse.test_fwc", location)
    assert {(r.date_key, r.sender, r.word): r["count"] for r in spark.table("warehouse.test_fwc").collect()} == counts
    assert os.path.getmtime(kept) == before


def test_failed_write_keeps_the_earlier_table(spark, scratch_dir):
    location = os.path.join(scratch_dir, "safe")
    store_table(spark.range(3), "warehouse.safe", location)
    with pytest.raises(Exception, match="made to fail"):
        store_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "warehouse.safe", location)
    assert spark.table("warehouse.safe").count() == 3


def test_view_reads_replaced_table(spark, scratch_dir):
    location = os.path.join(scratch_dir, "t")
    store_table(spark.range(3).withColumnRenamed("id", "v"), "warehouse.view_source", location)
    view = publish_view(spark, "warehouse.view_over_source", "SELECT count(*) AS n FROM warehouse.view_source")
    assert view.first().n == 3
    store_table(spark.range(5).withColumnRenamed("id", "v"), "warehouse.view_source", location)
    assert spark.sql("SELECT n FROM warehouse.view_over_source").first().n == 5


def test_export_files_numbered_across_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "exports")
    os.makedirs(os.path.join(root, "batch"))
    big = [f"line {i} " + "x" * 50 for i in range(3000)]
    with open(os.path.join(root, "batch", "big.txt"), "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + "\n".join(big) + "\n\n")
    with open(os.path.join(root, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("a\r\nb c\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_export_lines(spark, root)
        rows = {(r.source, r.line_no): r.line for r in got.collect()}
        n_splits = got.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert n_splits > 1
    assert [rows[("batch/big.txt", i + 1)] for i in range(3000)] == big
    assert rows[("batch/big.txt", 3001)] == ""
    assert rows[("small.txt", 1)] == "a\r" and rows[("small.txt", 2)] == "b c"
    assert len(rows) == 3003


def test_merge_into_stored_chats_is_idempotent(spark, scratch_dir):
    from chatmart.plans.storage import merge_into_stored_chats

    a = (T(2024, 1, 1, 8, 0), "Ann", "hi")
    b = (T(2024, 1, 1, 8, 1), None, None)
    c = (T(2024, 1, 1, 8, 2), "Ben", "yo")
    location = os.path.join(scratch_dir, "chats")
    first = spark.createDataFrame([a, a, b], schemas.CHATS)
    batch = spark.createDataFrame([a, b, b, c], schemas.CHATS)
    merge_into_stored_chats(spark, first, "landing.merge_test", location)
    once = spark_rows(merge_into_stored_chats(spark, batch, "landing.merge_test", location))
    twice = spark_rows(merge_into_stored_chats(spark, batch, "landing.merge_test", location))
    assert once == twice
    assert once == spark_rows(spark.createDataFrame([a, a, b, b, c], schemas.CHATS))


def test_expand_copies_in_blocks(spark):
    from chatmart.plans.storage import expand_copies

    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 3)], "k STRING, n LONG")
    got = sorted(r.k for r in expand_copies(df, "n", block=2).collect())
    assert got == ["a"] + ["b"] * 7 + ["c"] * 3


def test_warehouse_jobs_leave_named_tables_and_views(spark):
    folder = data_dir("sf0.001")
    for name in ("dim_date", "fact_chat", "fact_word_count", "report_member_rankings", "report_topic_rankings", "report_animal_types"):
        for _ in range(2):
            rows = getattr(warehouse, name)(spark, folder).count()
        assert spark.table(f"warehouse.{name}").count() == rows > 0
    assert warehouse.run_checks(spark, folder).count() == spark.table("warehouse.input_check_results").count() == 6
