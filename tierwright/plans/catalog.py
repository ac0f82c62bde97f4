"""Job discovery: every public function defined in a module of this package's subpackages is a job."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tierwright import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    subpackages = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in iter_modules(plans.__path__)
        if info.ispkg
    ]
    modules = [
        import_module(f"{pkg.__name__}.{info.name}")
        for pkg in subpackages
        for info in iter_modules(pkg.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
