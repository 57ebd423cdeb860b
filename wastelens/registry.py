"""Query registry. A query is a public function in a ``queries`` module that takes ``(spark, data_dir)``."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "reports",
    "exploration",
    "quality",
    "mining",
    "models",
    "streaming",
    "steps",
)


def queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    modules = (
        importlib.import_module(f"wastelens.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
