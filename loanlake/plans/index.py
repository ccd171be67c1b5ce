"""Discovery of the predefined queries, indexed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loanlake import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or not member.__module__.startswith(
        plans.__name__
    ):
        return False
    param_names = list(inspect.signature(member).parameters)
    return param_names == ["spark", "data_dir"] and not member.__name__.startswith("_")


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [import_module(module_info.name) for module_info in module_infos]
    return dict(
        pair for module in modules for pair in inspect.getmembers(module, _is_query)
    )
