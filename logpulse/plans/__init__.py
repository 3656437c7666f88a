"""Predefined plans: functions that take (spark, data_dir), run a job on the data directory and return its result.

Plans that write tables put them in a new directory under `spark.checkpoint.dir`. To choose the output path or resume
an earlier run, call the underlying job directly.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "abuse",
    "geography",
    "ingest",
    "live",
    "offsets",
    "performance",
    "traffic",
    "visitors",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
