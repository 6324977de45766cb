"""Ready-to-run jobs, one package per domain.

A job is a function ``(spark, data_dir, ...)`` that reads the input tables, composes operators
and returns a DataFrame. Jobs that persist tables take an ``output`` directory, which defaults to a new
scratch directory. If a job can be expressed in SQL, the adjacent ``<job>.sql`` holds its reference query.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = [
        import_module(module.name) for module in walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default arguments, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
