"""Job discovery: any public function that takes ``(spark, data_dir, ...)`` can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from logtally import models, plans, reports, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package and module order."""
    return {
        name: member
        for module in _iter_modules(streaming, plans, reports, models)
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job_function(module, member)
    }


def _iter_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job_function(module: ModuleType, member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
