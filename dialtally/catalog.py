"""Job discovery for the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "audits", "identity", "incremental", "streaming", "models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function in ``JOB_PACKAGES`` that requires exactly ``(spark, data_dir)``.
    """
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for member in vars(module).values():
                if _is_job(member) and member.__module__ == module.__name__:
                    jobs[member.__name__] = member
    return jobs


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    params = inspect.signature(candidate).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
