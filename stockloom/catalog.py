"""The named queries: self-contained functions of a session and a folder of extracts."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "warehouse",
    "reports",
    "website",
    "orders",
    "checkout",
    "quality",
    "streaming",
    "forecasting",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of a package's `queries` module, by name."""
    modules = [import_module(f"stockloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
