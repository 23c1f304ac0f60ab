"""Every job that has reference SQL returns the same rows as DuckDB on the same tables:
the small scale, and (when present) the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from roadpulse import jobs
from roadpulse.plans.reference_sql import BY_JOB
from tests.compare import assert_same_rows
from tests.conftest import data_root

ORDERED = {"daily_rows_by_year", "top_bottlenecks"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, BY_JOB[name], ordered=name in ORDERED)
