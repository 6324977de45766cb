"""Verify that Spark task retries do not change job results."""

import pytest
from pyspark import TaskContext

from ledgerlens.llm import jobs, tasks
from tests.support import bag


@pytest.mark.parametrize(
    "job", [jobs.jaccard_groups, jobs.filter_interactions, jobs.importance_draw]
)
def test_task_retries_do_not_change_results(
    spark, small_dir, tmp_path, monkeypatch, job
):
    expected = bag(job(spark, small_dir))
    original_as_batch = tasks._as_batch
    failure_marker = tmp_path / "failed"

    def fail_on_first_attempt(columns, schema):
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2 == 0:
            failure_marker.touch()
            raise InterruptedError("stopped by the test")
        return original_as_batch(columns, schema)

    monkeypatch.setattr(tasks, "_as_batch", fail_on_first_attempt)
    assert bag(job(spark, small_dir)) == expected and failure_marker.exists()
