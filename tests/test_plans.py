"""Plan shapes: small dimensions broadcast, no Python in the hot path, no single-task exchanges."""

from __future__ import annotations

import contextlib
import io

import pytest

from chatmart.plans import analysis, warehouse
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        warehouse._fact_chat,
        warehouse._fact_word_count,
        warehouse.report_member_rankings,
        warehouse.report_topic_rankings,
        warehouse.report_animal_types,
    ],
)
def test_dimension_joins_are_broadcast(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text


@pytest.mark.parametrize(
    "job",
    [
        warehouse.report_member_rankings,
        warehouse.report_topic_rankings,
        analysis.reply_gap,
        analysis.member_active_streaks,
    ],
)
def test_no_single_partition_exchange(spark, job):
    assert "SinglePartition" not in plan_text(job(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(analysis.hour_weekday_heatmap(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp_ntz>" in text


def test_calendar_filter_reaches_scan(spark):
    text = plan_text(warehouse.report_animal_types(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("IsNull(holiday)" in line and "Saturday" in line for line in pushed)
