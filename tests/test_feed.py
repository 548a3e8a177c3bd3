"""Streams over a made-up message feed equal a plain walk through its deliveries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from chatmart import schemas
from chatmart.streaming import feed

START, HOUR, DAY = dt.datetime(2024, 1, 1, 6), dt.timedelta(hours=1), dt.timedelta(days=1)


def made_up_feed():
    """Deliveries every twelve hours with repeats, late messages, wrong clocks and NULLs."""
    chance, rows = random.Random(3), []
    for step in range(10):
        received = START + step * 12 * HOUR
        for _ in range(12):
            stamp = received - chance.choice((1, 2, 11, 40, 100)) * HOUR
            rows.append((received, stamp, chance.choice(["Ann", "Ben", None]), chance.choice(["x", "x ", None])))
        rows += [(received, START, "Ann", "again"), (received, START, "Ann", "again")]
        if step in (0, 2, 5):
            rows += [(received, START, None, None)]
    rows += [(START + 12 * HOUR, dt.datetime(2068, 1, 1), "Ben", "x"), (START + 12 * HOUR, dt.datetime(1970, 1, 1), "Ben", "x"),
             (START + 24 * HOUR, START + 44 * HOUR, "Ben", "ahead")]
    return sorted(rows, key=lambda row: row[0])


def stream_in_parts(spark, job, folder, cuts, stops=()):
    """Run `job` over the feed cut into files at `cuts`, with a restart after each file in `stops`."""
    rows, edges = made_up_feed(), [0, *cuts, None]
    for i, (first, last) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(rows[first:last], schemas.MESSAGE_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if i in stops:
            job(spark, f"{folder}/in", f"{folder}/out")
    return Counter(tuple(row) for row in job(spark, f"{folder}/in", f"{folder}/out").collect())


def test_each_message_is_kept_once_a_day(spark, scratch_dir):
    expected, kept = Counter(), {}
    for received, *message in made_up_feed():
        last = kept.get(tuple(message))
        if last is None or received > last + 24 * HOUR:
            kept[tuple(message)] = received
            expected[(received, *message)] += 1
    # One cut lies within a delivery.
    assert stream_in_parts(spark, feed.feed_ingest, f"{scratch_dir}/a", [20, 50, 90], stops=[1]) == expected
    assert stream_in_parts(spark, feed.feed_ingest, f"{scratch_dir}/b", []) == expected
    assert spark.table("landing.feed_chats").count() == expected.total()


def plain_corrections(rows):
    open_from, seen, waiting, out, total = dt.date.min, dt.datetime.min, Counter(), Counter(), Counter()

    def publish(counts, received, correction):
        for (day, sender), n in counts.items():
            total[day, sender] += n
            out[(day, sender, received, correction, n, total[day, sender])] += 1

    deliveries = sorted({row[0] for row in rows})
    for received in deliveries:
        late = Counter()
        for _, stamp, sender, _ in (row for row in rows if row[0] == received and row[1] <= received + DAY):
            (late if stamp.date() < open_from else waiting)[stamp.date(), sender] += 1
            seen = max(seen, min(stamp, received))
        publish(late, received, True)
        open_from = (seen - DAY).date()
        final = Counter({key: n for key, n in waiting.items() if key[0] < open_from or received == deliveries[-1]})
        publish(final, received, False)
        waiting -= final
    return out


def test_late_messages_correct_published_days(spark, scratch_dir):
    expected = plain_corrections(made_up_feed())
    assert {correction for _, _, _, correction, _, _ in expected} == {True, False}
    assert stream_in_parts(spark, feed.daily_count_corrections, f"{scratch_dir}/a", [20, 50, 90], stops=[0, 2]) == expected
    assert stream_in_parts(spark, feed.daily_count_corrections, f"{scratch_dir}/b", []) == expected
    assert spark.read.parquet(f"{scratch_dir}/a/out/bad_clock").count() == 1
