"""The ready-made queries: every public function of a package's `queries` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

PACKAGES = ("plans", "fraud", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each query by name. It takes a session and a folder of Parquet tables."""
    modules = (import_module(f"nightledger.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
