import inspect

import pytest

from ledgerlens.plans import discover_jobs
from ledgerlens.schemas import TABLE_SCHEMAS
from tests.support import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "csv_export": 4,
    "parity_majority": 1,
    "random_table": 10_000,
    "shop_integrity_report": 7,
    "sql_query": 5,
    "synthetic_orders": 50_000,
    "table_counts": len(TABLE_SCHEMAS),
}
JOBS_REQUIRING_ARGUMENTS = {
    "csv_import",
    "queue_worker_stream",
    "roster_restore",
    "statement_corrections",
    "stock_on_date",
    "stored_table",
}
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name not in JOBS_REQUIRING_ARGUMENTS
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, output, name):
    options = (
        {"output": output}
        if "output" in inspect.signature(JOBS[name]).parameters
        else {}
    )
    assert len(
        JOBS[name](spark, empty_dir, **options).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
