"""Jobs that store tables give the same result when run again in the same session."""

from __future__ import annotations

import pytest

from chatmart.plans import storage
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "job",
    [
        storage.build_warehouse,
        storage.warehouse_test_suite,
        storage.publish_member_rankings,
        storage.full_refresh_run,
        storage.merge_overlapping_exports,
        storage.calendar_landing_build,
    ],
)
def test_rerun_gives_same_rows(spark, job, scratch_dir):
    folder = data_dir("sf0.001")
    first = spark_rows(job(spark, folder))
    second = spark_rows(job(spark, folder))
    assert first == second and sum(first.values()) > 0
