"""Questions, shareable copies, links, cohorts and holiday corrections, with known answers.

All chats, names, numbers and links are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.operators import sharing
from chatmart.operators.activity import member_retention_cohorts
from chatmart.operators.questions import unanswered_questions
from chatmart.plans import storage
from chatmart.sources.catalog import store_table

NBSP = "\u00a0"


def chats(spark, rows):
    rows = [(dt.datetime.fromisoformat(t) if isinstance(t, str) else t, sender, message) for t, sender, message in rows]
    return spark.createDataFrame(rows, schemas.CHATS)


def test_questions_equal_a_plain_search(spark):
    chance = random.Random(2)
    start = dt.datetime(2024, 1, 1, 23, 0)
    rows = []
    for _ in range(400):
        # Busy and quiet spells over several days, often with one person alone.
        minute = chance.choice((0, 1, 29, 30, 31, 60, 1440, 2880, 2900, 6000)) + chance.randrange(3)
        sender = chance.choice(["Ann", "Ann", "Ann", "Ben", "Cid", None])
        rows.append((start + dt.timedelta(minutes=minute), sender, chance.choice(["why?", "so? " + NBSP, "a?b", "no", None, "?!"])))
    rows += [(dt.datetime(2024, 3, 1), "Ann", "anyone?"), (dt.datetime(2024, 3, 1, 0, 30), "Ben", "yes"), (dt.datetime(2024, 3, 5), "Ben", "last?")]
    expected = set()
    for asked, sender, message in rows:
        if sender and message in ("why?", "so? " + NBSP, "anyone?", "last?"):
            later = min((t for t, other, _ in rows if other and other != sender and t > asked), default=None)
            if later is None or later > asked + dt.timedelta(minutes=30):
                expected.add((asked, sender, message, later))
    found = unanswered_questions(chats(spark, rows)).collect()
    assert len(found) == len(expected) > 3
    assert {tuple(row) for row in found} == expected


def test_shared_copy_masks_texts_and_hides_names(spark, scratch_dir):
    texts = {
        "ask @Ann, now": "ask [member] now", "call +1 555 0100 222!": "call [phone]!", "a@example.org" + NBSP + "b": "[member]" + NBSP + "b",
        "x@y@z": "[member]", "+1 555 01": "+1 555 01", "+1--5550100222": "+1--5550100222", "+123456789 0 x": "[phone] x", "": "", None: None, "@": "[member]",
    }
    rows = [("2024-01-01 10:00", "Ann", text) for text in texts] + [("2024-01-01 10:00", None, "Ann joined"), ("2024-01-01 10:00", "ann", None)]
    copy = sharing.shareable_chats(chats(spark, [*rows, rows[0]]), "made-up key")
    found = copy.collect()
    ann = hmac.new(b"made-up key", b"Ann", hashlib.sha256).hexdigest()
    assert len(found) == len(texts) + 2
    assert {row.message for row in found if row.member == ann} == set(texts.values())
    assert copy.select("member").distinct().count() == 2
    with pytest.raises(ValueError, match="key"):
        sharing.shareable_chats(chats(spark, rows), "")
    assert storage.kept_secret(spark, "test") == storage.kept_secret(spark, "test")


def test_links_lose_the_punctuation_around_them(spark):
    rows = [
        ("2024-01-02 10:00", "Ann", "(https://Docs.example.test/a?b=1), WWW.Example.test. http:// www."),
        ("2024-01-01 10:00", None, f"x{NBSP}https://Docs.example.test/a?b=1"), ("2024-01-03 10:00", "Ann", '"https://Docs.example.test/a?b=1"'),
        ("2024-01-03 10:00", "Ben", "HTTPS://docs.example.test#x nohttp://x.test"), ("2024-01-03 10:00", "Ben", None),
    ]
    found = {tuple(row) for row in sharing.shared_links(chats(spark, rows)).collect()}
    assert found == {
        ("https://Docs.example.test/a?b=1", "docs.example.test", 3, 1, dt.datetime(2024, 1, 1, 10)),
        ("WWW.Example.test", "www.example.test", 1, 1, dt.datetime(2024, 1, 2, 10)),
        ("HTTPS://docs.example.test#x", "docs.example.test", 1, 1, dt.datetime(2024, 1, 3, 10)),
    }


def test_cohorts_ignore_stray_stamps_and_repeats(spark):
    days = dims.calendar_days(spark, "2024-01-01", "2024-12-31")
    rows = [("1970-01-01 00:00", "Ann", "x"), ("2024-01-31 10:00", "Ann", "x"), ("2024-01-31 10:00", "Ann", "x"), ("2024-03-01 10:00", "Ann", "x"),
            ("2024-01-01 10:00", "Ben", None), ("2024-02-01 10:00", "Cid", "x"), ("2024-02-01 10:00", None, "x"), ("2068-12-31 10:00", "Dee", "x")]
    found = {tuple(row) for row in member_retention_cohorts(chats(spark, rows), days).collect()}
    assert found == {(dt.date(2024, 1, 1), 0, 2, 2, 1.0), (dt.date(2024, 1, 1), 2, 1, 2, 0.5), (dt.date(2024, 2, 1), 0, 1, 1, 1.0)}


def test_corrected_holidays_reach_the_dimension_and_apply_once(spark, scratch_dir):
    holidays = lambda rows: spark.createDataFrame([(dt.date.fromisoformat(d), name) for d, name in rows], "date date, holiday string")
    calendar = dims.landing_calendar(spark, holidays([("2024-01-02", "Old"), ("2024-01-06", "Gone"), ("2024-01-03", "Same")]), "2024-01-01", "2024-01-10")
    store_table(calendar, "landing.test_holidays", f"{scratch_dir}/calendar")
    corrected = holidays([("2024-01-02", "New"), ("2024-01-03", "Same"), ("2024-01-04", "B"), ("2024-01-04", "A"), ("2030-01-01", "Outside")])
    messages = chats(spark, [("2024-01-04 10:00", "Ann", "x"), ("2024-01-04 10:00", "Ann", "x"), ("2024-01-03 10:00", "Ann", "x")])
    update = lambda: storage.update_holidays(spark, corrected, messages, "landing.test_holidays", "warehouse.test_holidays", scratch_dir)
    assert {tuple(row) for row in update().collect()} == {
        (dt.date(2024, 1, 2), "Old", "New", False, 0), (dt.date(2024, 1, 6), "Gone", None, False, 0), (dt.date(2024, 1, 4), None, "A; B", True, 2),
    }
    dimension = spark.table("warehouse.test_holidays").where(F.col("holiday").isNotNull())
    assert {row.holiday for row in dimension.collect()} == {"New", "Same", "A; B"}
    # As after a stop between the two tables: the dimension still shows the old list.
    store_table(dims.dim_date(calendar), "warehouse.test_holidays", f"{scratch_dir}/old")
    assert update().count() == 0
    assert spark.table("warehouse.test_holidays").where("holiday = 'A; B'").count() == 1
