"""Discover queries and streaming jobs by inspecting the library's packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from airtally import jobs, models, plans, streaming
from airtally.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions that require exactly ``spark`` and ``data_dir``, by name."""

    def is_query(member: object) -> bool:
        return inspect.isfunction(member) and get_required_arguments(member) == [
            "spark",
            "data_dir",
        ]

    return _find_public_members(is_query, plans, jobs, streaming, models)


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete job classes that require at most ``spark`` and ``provinces``, by name."""

    def is_job(member: object) -> bool:
        return (
            inspect.isclass(member)
            and issubclass(member, StreamJob)
            and not inspect.isabstract(member)
            and set(get_required_arguments(member)) <= {"spark", "provinces"}
        )

    return _find_public_members(is_job, streaming)


def get_required_arguments(function: Callable) -> list[str]:
    """Return the names of the parameters that have no default value."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _find_public_members(
    predicate: Callable[[object], bool], *packages: ModuleType
) -> dict:
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, predicate)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
