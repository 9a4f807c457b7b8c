"""Registry of all jobs and reports, keyed by command name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    campaigns,
    churn,
    corrections,
    exchange,
    learning,
    lifecycle,
    loads,
    model,
    promotions,
    quality,
    refresh,
    report,
    sales,
    segments,
    steps,
    tiles,
)
from tillwise.streaming import jobs

_JOBS = (refresh, loads, corrections, exchange, jobs)
_REPORTS = (
    quality,
    model,
    churn,
    segments,
    lifecycle,
    sales,
    promotions,
    campaigns,
    learning,
    report,
    tiles,
    steps,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_JOBS, *_REPORTS)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
