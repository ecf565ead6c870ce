"""Discover jobs: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.importing",
    "plans.registry",
    "plans.downloads",
    "plans.modules",
    "plans.quality",
    "plans.consolidation",
    "plans.reports",
    "streaming.registry",
    "streaming.archives",
    "streaming.modules",
    "streaming.checks",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in ``JOB_MODULES`` order."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"modulelake.{module_name}")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                signature = inspect.signature(member)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if has_job_params and signature.return_annotation == "DataFrame":
                    jobs[name] = member
    return jobs
