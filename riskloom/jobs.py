"""Discovery of built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.streaming import backfill


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that require exactly ``(spark, data_dir)``."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "riskloom.plans.")
    )
    modules = [
        import_module(name) for name in module_names if name != "riskloom.plans.inputs"
    ]
    return {
        name: function
        for module in [*modules, backfill]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_arguments(function) == ["spark", "data_dir"]
    }


def _required_arguments(function: Callable) -> list[str]:
    params = inspect.signature(function).parameters.values()
    named_params = [param for param in params if param.kind is not param.VAR_KEYWORD]
    return [param.name for param in named_params if param.default is param.empty]
