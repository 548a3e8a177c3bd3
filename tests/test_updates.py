"""A warehouse kept by day: merges equal a full build, also after a stop at any step.

All chats are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.operators import facts
from chatmart.plans import storage, updates
from chatmart.sources.catalog import store_table
from chatmart.sources.versions import DayVersions

STORED = [
    ("2024-01-01 10:00", "Ann", "java java"), ("2024-01-01 10:00", "Ann", "java java"), ("2024-01-01 10:05", None, "Ben joined"),
    ("2024-01-02 09:00", "Ben", "python, api"), ("2024-01-03 09:00", "Ben", None), ("1970-01-01 00:00", "Cid", "stray"),
]
EXPORTED = [
    # One copy of a row that is stored twice, and two of one that is stored once.
    ("2024-01-01 10:00", "Ann", "java java"), ("2024-01-02 09:00", "Ben", "python, api"), ("2024-01-02 09:00", "Ben", "python, api"),
    ("2024-01-04 12:00", "Ann", "new day"), ("2068-12-31 00:00", None, None), ("2024-01-03 09:00", "Ben", None),
]
RELATIONS = ["dim_date", "fact_chat", "fact_word_count", "report_member_rankings", "report_topic_rankings", "report_animal_types"]


def chats(spark, rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), sender, message) for t, sender, message in rows], schemas.CHATS)


def calendar(spark):
    holidays = spark.createDataFrame([(dt.date(2024, 1, 2), "Made-up Day")], "date date, holiday string")
    return dims.landing_calendar(spark, holidays, "2024-01-01", "2024-01-10")


def contents(spark, database):
    return {name: Counter(map(tuple, spark.table(f"{database}.{name}").collect())) for name in RELATIONS}


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    merged = storage.merge_chats(chats(spark, STORED), chats(spark, EXPORTED))
    storage.build_tables(spark, merged, calendar(spark), str(tmp_path_factory.mktemp("full")), "full_build")
    return contents(spark, "full_build")


def test_merge_equals_a_full_build_after_a_stop_at_any_step(spark, scratch_dir, expected, monkeypatch):
    store = DayVersions(spark, scratch_dir, "kept_by_day")
    updates.build_by_day(store, chats(spark, STORED), calendar(spark))
    before = contents(spark, "kept_by_day")
    steps = []

    def stopping_at(step, number):
        def run(self, *args):
            steps.append(number)
            if len(steps) == stop:
                raise KeyboardInterrupt
            return step(self, *args)
        return run

    with monkeypatch.context() as patched:
        for name in ("write", "switch"):
            patched.setattr(DayVersions, name, stopping_at(getattr(DayVersions, name), name))
        for stop in range(1, 8):
            steps.clear()
            with pytest.raises(KeyboardInterrupt):
                updates.merge_into_warehouse(store, chats(spark, EXPORTED))
            assert store.spark.table("kept_by_day.chats").count() == len(STORED)
    assert steps[-1] == "switch"
    assert contents(spark, "kept_by_day") == before

    changes = updates.merge_into_warehouse(store, chats(spark, EXPORTED))
    assert {tuple(row) for row in changes.collect()} == {
        (dt.date(2024, 1, 2), 1, 1, 4), (dt.date(2024, 1, 4), 0, 1, 2), (None, 1, 1, 1),
    }
    assert contents(spark, "kept_by_day") == expected
    assert spark.table("kept_by_day.check_results").count() == 16
    version = store.current()
    assert updates.merge_into_warehouse(store, chats(spark, EXPORTED)).count() == 0
    assert store.current() == version and contents(spark, "kept_by_day") == expected


def test_extended_calendar_equals_a_full_build_after_a_stop(spark, scratch_dir, monkeypatch):
    holidays = spark.createDataFrame([(dt.date(2020, 1, 5), "Made-up Day"), (dt.date(2020, 1, 2), "Not in the old list")], "date date, holiday string")
    rows = chats(spark, [("2020-01-02 10:00", "Ann", "java"), ("2020-01-04 10:00", "Ann", "rust"), ("2020-01-04 10:00", "Ann", "rust"), ("2068-12-31 00:00", "Ben", "zig")])
    old = dims.landing_calendar(spark, holidays.limit(0), "2020-01-01", "2020-01-03")
    store = DayVersions(spark, f"{scratch_dir}/by_day", "rolled_test")
    store_table(old, "landing.test_rolled", f"{scratch_dir}/calendar")
    updates.build_by_day(store, rows, old)
    new = dims.landing_calendar(spark, holidays, "2020-01-04", "2020-01-05")
    storage.build_tables(spark, rows, old.unionByName(new), f"{scratch_dir}/full", "rolled_full")
    extend = lambda: updates.extend_calendar(store, "landing.test_rolled", holidays, "2020-01-05")

    def stop(*_):
        raise KeyboardInterrupt

    # Before the new version takes effect, and after it but before the calendar is stored.
    for step in (DayVersions, "switch"), (updates, "publish_warehouse"):
        with monkeypatch.context() as patched:
            patched.setattr(*step, stop)
            with pytest.raises(KeyboardInterrupt):
                extend()
    found = {(row.date, row.week_day, row.holiday, row.n_messages) for row in extend().collect()}
    assert found == {(dt.date(2020, 1, 4), 5, None, 2), (dt.date(2020, 1, 5), 6, "Made-up Day", 0)}
    assert contents(spark, "rolled_test") == contents(spark, "rolled_full")
    version = store.current()
    assert extend().count() == 0 and store.current() == version
    assert contents(spark, "rolled_test") == contents(spark, "rolled_full")


def test_words_of_a_refresh_are_counted_without_moving_them(spark, scratch_dir, monkeypatch):
    store = DayVersions(spark, scratch_dir, "counted_in_place")
    written, write = [], DayVersions.write

    def recording(self, df, table, version):
        if table == "fact_word_count":
            written.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return write(self, df, table, version)

    monkeypatch.setattr(DayVersions, "write", recording)
    updates.build_by_day(store, chats(spark, STORED), calendar(spark))
    updates.merge_into_warehouse(store, chats(spark, EXPORTED))
    assert len(written) == 2 and not any("Exchange hashpartitioning" in plan for plan in written)
    merged = storage.merge_chats(chats(spark, STORED), chats(spark, EXPORTED))
    expected = facts.fact_word_count(merged, dims.dim_date(calendar(spark)))
    assert Counter(map(tuple, spark.table("counted_in_place.fact_word_count").collect())) == Counter(map(tuple, expected.collect()))
