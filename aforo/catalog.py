"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aforo.dashboard import jobs as dashboard
from aforo.models import jobs as models
from aforo.places import jobs as places
from aforo.plans import jobs as plans
from aforo.quality import jobs as quality
from aforo.sources import jobs as sources
from aforo.streaming import jobs as streaming
from aforo.warehouse import drills, table_jobs, workflows
from aforo.warehouse import jobs as warehouse

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    sources,
    warehouse,
    workflows,
    table_jobs,
    drills,
    plans,
    dashboard,
    quality,
    places,
    models,
    streaming,
]

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
