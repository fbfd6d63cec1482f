"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotline.plans.cleaning import jobs as cleaning
from lotline.plans.cleaning import steps
from lotline.plans.features import correlations, drift, scaling, splits
from lotline.plans.files import exports, imports
from lotline.plans.imputation import jobs as imputation
from lotline.plans.imputation import rules
from lotline.plans.market import premiums, zips
from lotline.plans.preparation import jobs as preparation
from lotline.plans.pricing import linear, predictions
from lotline.plans.quality import counts, losses, validation
from lotline.plans.updates import jobs as updates
from lotline.streaming import feed, ingest, medians, scoring

Job = Callable[..., DataFrame]

_MODULES = {
    "End to end": (preparation,),
    "Files": (imports, exports),
    "Cleaning": (cleaning, steps),
    "Input quality": (validation, counts, losses),
    "Imputation": (imputation, rules),
    "Splits, scalers and vectors": (splits, scaling, correlations, drift),
    "Market reports": (premiums, zips),
    "Price models": (linear, predictions),
    "Stored tables": (updates,),
    "Streams": (ingest, feed, medians, scoring),
}


def _discover_jobs(module) -> list[Job]:
    """Return the module's public functions that take ``(spark, source)``, excluding readers."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    ]


JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    category: [job for module in modules for job in _discover_jobs(module)]
    for category, modules in _MODULES.items()
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
