"""Built-in reports over a folder of the standard tables, as functions of ``(spark, data_dir)``.

Each report module has a ``*_sql`` counterpart with equivalent DuckDB queries, and the tests compare the two.
Reports that run a job with stored output write it to a new folder under ``spark.checkpoint.dir``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

REPORT_MODULES = (
    "preparation",
    "splitting",
    "model_inputs",
    "regression",
    "accuracy",
    "upkeep",
)


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports by name: the public functions defined in ``REPORT_MODULES``."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in REPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
