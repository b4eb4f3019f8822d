"""Job discovery and job option parsing."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from pricebook import models, plans, streaming

Job = Callable[..., DataFrame]

_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
}


def all_jobs() -> dict[str, Job]:
    """Discover the batch, streaming and model jobs: public functions with the signature ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_job_signature
                    and func.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs


def job_options(job: Job) -> dict[str, Callable[[str], Any]]:
    """Map each job parameter that can be parsed from a string to its parser, excluding the directory parameters."""
    return {
        name: _PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in _PARSERS and name not in ("data_dir", "output_dir")
    }


def parse_options(job: Job, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse strings such as 'day=2025-06-30' into keyword arguments for the job."""
    parsers, options = job_options(job), {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if name not in parsers or not separator:
            raise ValueError(
                f"{assignment!r} sets none of the options of {job.__name__}: {list(parsers)}"
            )
        options[name] = parsers[name](raw_value)
    return options
