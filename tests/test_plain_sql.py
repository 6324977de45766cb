"""Test that every job with reference SQL matches the DuckDB result and uses no cross joins or row-at-a-time UDFs."""

import re

import pytest

from ledgerlens.plans import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, physical_plan, written_plans

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    with written_plans() as plans:
        result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(JOBS[name]), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join([*plans, physical_plan(result_df)]),
    )
