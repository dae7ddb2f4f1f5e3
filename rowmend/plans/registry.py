"""Discover the built-in jobs and load their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowmend import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions in the plans and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def load_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query in ``<job>.sql`` next to the job's module, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
