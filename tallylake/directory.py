"""Discover the built-in jobs by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

# Packages that have a `queries` module, in pipeline order.
QUERY_PACKAGES = (
    "bronze",
    "silver",
    "quality",
    "profiling",
    "gold",
    "answers",
    "models",
    "catalog",
    "monitoring",
    "streaming",
    "plans",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return public `queries` functions by name; each takes a session and a raw data directory."""
    modules = [
        import_module(f"tallylake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
