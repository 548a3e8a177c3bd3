"""Properties: rendering messages as export text and parsing them gives them back;
results do not depend on the session time zone or on how lines are chunked."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from chatmart import schemas
from chatmart.operators import ingest
from chatmart.plans import analysis, warehouse
from tests.compare import spark_rows
from tests.conftest import data_dir

NNBSP = "\u202f"

# Made-up senders and message words for generated exports.
names = st.sampled_from(["Ann", "Ben Obi", "+1 555 0100", "René", "cy"])
words = st.text(alphabet=st.sampled_from(list("abcxyz:!,. #@é😂")), min_size=1, max_size=8).filter(
    lambda w: w.strip() == w and w != ""
)
texts = st.lists(words, min_size=1, max_size=6).map(" ".join)
stamps = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2068, 12, 31)).map(
    lambda t: t.replace(second=0, microsecond=0)
)
messages = st.lists(
    st.tuples(stamps, names, st.lists(texts, min_size=1, max_size=3), st.booleans()), min_size=1, max_size=8
)


def render(ts: dt.datetime, sender: str, pieces: list[str], twelve_hour: bool) -> list[str]:
    if twelve_hour:
        hour = ts.hour % 12 or 12
        stamp = f"{ts.month}/{ts.day}/{ts.year % 100:02d}, {hour}:{ts.minute:02d}{NNBSP}{'PM' if ts.hour >= 12 else 'AM'}"
    else:
        stamp = f"{ts.day:02d}/{ts.month:02d}/{ts.year:04d}, {ts.hour:02d}:{ts.minute:02d}"
    return [f"{stamp} - {sender}: {pieces[0]}", *pieces[1:]]


@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(msgs=messages)
def test_render_then_parse_round_trip(spark, msgs):
    msgs = [m for m in msgs if m[3] is False or 1969 <= m[0].year <= 2068]
    lines, expected = [], []
    for ts, sender, pieces, twelve in msgs:
        if twelve and ts.year < 1969:
            twelve = False
        start = len(lines) + 1
        lines.extend(render(ts, sender, pieces, twelve))
        expected.append(("x.txt", start, ts, sender, " ".join(pieces)))
    df = spark.createDataFrame([("x.txt", i + 1, t) for i, t in enumerate(lines)], schemas.EXPORT_LINES)
    chats, quarantine, _ = ingest.parse_chats(df, chunk_size=3)
    got = sorted(tuple(r) for r in chats.collect())
    assert got == sorted(expected)
    assert quarantine.count() == 0


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = data_dir("sf0.001")
    jobs = [warehouse.fact_chat, analysis.hour_weekday_heatmap, warehouse.report_member_rankings, analysis.conversation_sessions]
    base = [spark_rows(j(spark, folder)) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = [spark_rows(j(spark, folder)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_message_totals_add_up(spark):
    folder = data_dir("sf0.001")
    fact = warehouse.fact_chat(spark, folder)
    ranking = warehouse.report_member_rankings(spark, folder)
    n = spark.read.parquet(f"{folder}/chat_messages.parquet").count()
    assert fact.count() == n
    assert ranking.agg({"total_messages": "sum"}).first()[0] == n


def test_chunk_size_does_not_change_messages(spark):
    lines = spark.read.schema(schemas.EXPORT_LINES).parquet(f"{data_dir('sf0.001')}/export_lines.parquet")
    small = spark_rows(ingest.assemble_messages(lines, chunk_size=5))
    large = spark_rows(ingest.assemble_messages(lines))
    assert small == large
