"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastegrid.plans import (
    evaluation,
    ingestion,
    leaderboards,
    lookups,
    merging,
    recommending,
    registry,
    reports,
    serving,
    similarity,
    training,
)
from tastegrid.streaming import learning, ratings, requests

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    lookups,
    leaderboards,
    serving,
    training,
    evaluation,
    recommending,
    similarity,
    reports,
    registry,
    merging,
    ratings,
    requests,
    learning,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
