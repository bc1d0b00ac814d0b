"""Job registry for lookup by name. A job is a function of a SparkSession and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "plans.jobs",
    "ingest.jobs",
    "quality.jobs",
    "analysis.jobs",
    "models.jobs",
    "streaming.jobs",
    "steps.reading",
    "steps.selecting",
    "steps.rewriting",
    "steps.summing",
    "steps.merging",
)


def discover_jobs() -> dict[str, Job]:
    """Find the job modules' public functions annotated to return a DataFrame, keyed by name."""
    modules = [importlib.import_module(f"rooftally.{name}") for name in JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
