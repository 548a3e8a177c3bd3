"""Small hand-made cases with known answers for parsing, the warehouse and the checks.

All names, numbers and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.operators import facts, ingest, quality, reports

D = dt.date
T = dt.datetime
NNBSP = "\u202f"

EXPORT = [
    "text before any header",
    "02/01/2024, 08:15 - Ann: hello world again",
    "bye",
    "02/01/2024, 08:15 - Ann: see https://example.org at 10:30",
    "02/01/2024, 09:00 - Ben joined",
    "02/01/2024, 09:01 - Ben renamed the group to Plan: Q1",
    "02/01/2024, 09:02 - +1 555 0100: hi",
    "",
    "   second line",
    "02/01/2024, 09:03 - Ben:",
]


def lines_df(spark, texts, source="a.txt"):
    return spark.createDataFrame([(source, i + 1, t) for i, t in enumerate(texts)], schemas.EXPORT_LINES)


def test_export_messages_append_and_overwrite(spark):
    lines = lines_df(spark, EXPORT)
    got = {r.line_no: r for r in ingest.assemble_messages(lines).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7, 10]
    assert got[2].message == "hello world again bye"
    assert got[4].sender == "Ann" and got[4].message == "see https://example.org at 10:30"
    assert got[5].sender is None and got[5].message == "Ben joined"
    assert got[6].sender == "Ben renamed the group to Plan" and got[6].message == "Q1"
    assert got[7].sender == "+1 555 0100" and got[7].message == "hi  second line"
    assert got[10].sender == "Ben" and got[10].message == ""
    assert all(r.timestamp.date() == D(2024, 1, 2) for r in got.values())
    over = {r.line_no: r.message for r in ingest.assemble_messages(lines, continuation="overwrite").collect()}
    assert over[2] == " byeo world again"
    assert over[7] == "  second line"


def test_chats_turn_empty_text_into_null(spark):
    chats, quarantine, audit = ingest.parse_chats(lines_df(spark, EXPORT))
    by_line = {r.line_no: r.message for r in chats.collect()}
    assert by_line[10] is None
    assert quarantine.count() == 0
    a = audit.collect()[0]
    assert (a.n_lines, a.n_messages, a.n_formats, a.n_bad_stamps, a.n_preamble, a.rejected) == (10, 6, 1, 0, 1, False)


@pytest.mark.parametrize(
    "stamp, expected",
    [
        (f"1/2/24, 12:05{NNBSP}AM", T(2024, 1, 2, 0, 5)),
        (f"1/2/24, 12:05{NNBSP}PM", T(2024, 1, 2, 12, 5)),
        (f"12/31/68, 11:59{NNBSP}PM", T(2068, 12, 31, 23, 59)),
        (f"1/2/69, 1:05{NNBSP}PM", T(1969, 1, 2, 13, 5)),
        ("10/03/2024, 02:30", T(2024, 3, 10, 2, 30)),
        (f"1/2/24, 13:05{NNBSP}PM", None),
        ("31/02/2024, 10:00", None),
    ],
)
def test_header_stamps(spark, stamp, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ingest.parse_timestamps(lines_df(spark, [f"{stamp} - Ann: x"])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == 1
    assert rows[0].timestamp == expected


@pytest.mark.parametrize("line", ["1/2/24, 1:05 PM - Ann: x", "2/1/2024, 08:15 - Ann: x", " 02/01/2024, 08:15 - A: x"])
def test_not_headers(spark, line):
    assert ingest.classify_lines(lines_df(spark, [line])).first().format is None


def test_headerless_and_bad_stamp_quarantine(spark):
    lines = lines_df(spark, ["no header here", "still none"], "empty.txt").unionByName(
        lines_df(spark, ["02/01/2024, 08:15 - Ann: ok", "31/02/2024, 10:00 - Ann: bad", "tail", "02/01/2024, 08:16 - Ann: ok2"], "b.txt")
    )
    q = sorted((r.source, r.line_no, r.reason) for r in ingest.quarantine_lines(lines).collect())
    assert q == [("b.txt", 2, "bad_stamp"), ("b.txt", 3, "bad_stamp"), ("empty.txt", 1, "no_header"), ("empty.txt", 2, "no_header")]
    with pytest.raises(ingest.ExportError, match="empty.txt"):
        ingest.parse_chats_strict(lines)


def test_message_spanning_many_chunks(spark):
    texts = ["02/01/2024, 08:15 - Ann: start"] + [f"l{i}" for i in range(1, 250)] + ["02/01/2024, 08:16 - Ben: next"]
    got = {r.line_no: r.message for r in ingest.assemble_messages(lines_df(spark, texts), chunk_size=7).collect()}
    assert got[1] == "start " + " ".join(f"l{i}" for i in range(1, 250))
    assert got[251] == "next"


CHATS = [
    (T(2024, 1, 1, 10, 0), "Ann", "Python"),
    (T(2024, 1, 2, 5, 0), "Ann", "Python, python!"),
    (T(2024, 1, 2, 8, 59), "Ann", "C# rust"),
    (T(2024, 1, 2, 9, 0), "Ben", '"java" rust.'),
    (T(2024, 1, 2, 11, 0), "Ben", "... node.js"),
    (T(2024, 1, 2, 20, 0), None, "Cy joined"),
    (T(2024, 1, 3, 17, 0), "Cy", None),
    (T(2024, 1, 6, 12, 0), "Ben", "<Media omitted>"),
    (T(2019, 12, 31, 23, 59), "Ann", "zig"),
    (T(2024, 2, 1, 4, 59), "Ann", "zig"),
]


@pytest.fixture()
def warehouse_case(spark):
    chats = spark.createDataFrame(CHATS, schemas.CHATS)
    holidays = spark.createDataFrame([(D(2024, 1, 1), "New Year")], schemas.HOLIDAYS)
    calendar = dims.landing_calendar(spark, holidays, "2024-01-01", "2024-01-07")
    dim_date = dims.dim_date(calendar)
    fact = facts.fact_chat(chats, dim_date)
    fwc = facts.fact_word_count(chats, dim_date)
    return chats, dim_date, fact, fwc


def test_warehouse_case(spark, warehouse_case):
    chats, dim_date, fact, fwc = warehouse_case
    assert fact.count() == 10
    assert fact.filter("date_key IS NULL").count() == 2
    words = {(r.date_key, r.sender, r.word): r["count"] for r in fwc.collect()}
    assert len(words) == 12
    assert words[(D(2024, 1, 2), "Ann", "python")] == 2
    assert words[(D(2024, 1, 2), "Ben", 'java"')] == 1
    assert words[(D(2024, 1, 2), "Ben", "nodejs")] == 1
    assert words[(None, "Ann", "zig")] == 2
    members = {(r.date, r.sender): (r.total_messages, r.rank) for r in reports.report_member_rankings(fact, dim_date).collect()}
    assert len(members) == 7
    assert members[(D(2024, 1, 2), None)] == (1, 3)
    assert members[(None, "Ann")] == (2, 1)
    topics = {(r.date, r.topic): (r.total_mentions, r.rank) for r in reports.report_topic_rankings(fwc, dims.dim_topic(spark), dim_date).collect()}
    assert topics == {
        (D(2024, 1, 1), "python"): (1, 1),
        (D(2024, 1, 2), "python"): (2, 1),
        (D(2024, 1, 2), "rust"): (2, 1),
        (D(2024, 1, 2), "c#"): (1, 3),
    }
    animal = {(r.date, r.sender): (r.animal_type, r["count"]) for r in reports.report_animal_types(fact, dims.dim_hour(spark), dim_date).collect()}
    assert animal == {
        (D(2024, 1, 2), "Ann"): ("Early bird", 2),
        (D(2024, 1, 2), "Ben"): ("Anti-social", 1),
        (D(2024, 1, 2), None): ("Nocturnal bird", 1),
        (D(2024, 1, 3), "Cy"): ("Loner", 1),
    }
    checks = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.run_checks(
        spark, {"dim_date": dim_date, "dim_hour": dims.dim_hour(spark), "fact_word_count": fwc}, quality.WAREHOUSE_RULES
    ).collect()}
    assert len(checks) == 16
    assert {k: v for k, v in checks.items() if v} == {("fact_word_count", "date_key", "not_null"): 1}


def test_report_queries(spark, warehouse_case):
    chats, dim_date, fact, fwc = warehouse_case
    ranking = reports.report_topic_rankings(fwc, dims.dim_topic(spark), dim_date)
    assert reports.daily_top_topics(ranking).count() == 4
    assert [(r.topic, r.total_mentions) for r in reports.all_time_topics(ranking).collect()] == [
        ("python", 3), ("rust", 2), ("c#", 1)
    ]
    top = reports.daily_top_member(reports.report_member_rankings(fact, dim_date)).collect()
    assert len(top) == 6 and top[-1].date is None


@pytest.mark.parametrize(
    "values, check, expected",
    [
        ([1, 1, 2, None, None], "unique", [(1, 2)]),
        ([1, None], "not_null", [None]),
        ([0, 1, 7, 8, None], "in_range", [0, 8]),
    ],
)
def test_checks_on_integers(spark, values, check, expected):
    df = spark.createDataFrame([(v,) for v in values], "v INT")
    if check == "unique":
        got = [(r.value, r.n_records) for r in quality.check_unique(df, "v").collect()]
    elif check == "not_null":
        got = [r.v for r in quality.check_not_null(df, "v").collect()]
    else:
        got = sorted(r.v for r in quality.check_in_range(df, "v", 1, 7).collect())
    assert got == expected


def test_checks_on_text_and_decimals(spark):
    names = spark.createDataFrame([("Monday",), ("monday",), (None,)], "v STRING")
    assert [(r.value, r.n_records) for r in quality.check_accepted_values(names, "v", dims.DAY_NAMES).collect()] == [("monday", 1)]
    nums = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 0.5, 1.0, 1.5, None)], "v DOUBLE")
    assert sorted(r.v for r in quality.check_positive_integer(nums, "v").collect()) == [-1.0, 0.0, 0.5]
    texts = spark.createDataFrame([(x,) for x in ("", " ", "\t", "\u00a0", "a", None)], "v STRING")
    assert sorted(r.v for r in quality.check_not_blank(texts, "v").collect()) == ["", "\t", " "]


def test_calendar_rejects_start_after_end(spark):
    with pytest.raises(ValueError):
        dims.calendar_days(spark, "2024-01-02", "2024-01-01")
