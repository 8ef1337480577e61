"""Registry of the built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayflow.queries import (
    cleaning,
    evaluation,
    models,
    preparation,
    profiling,
    screening,
    streams,
    tuning,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        profiling,
        cleaning,
        preparation,
        models,
        tuning,
        screening,
        evaluation,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
