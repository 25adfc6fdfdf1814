"""Registry of available jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seatwise.plans import (
    audits,
    estimates,
    fieldwork,
    outcomes,
    preparation,
    pricing,
    randomization,
    revisions,
    runs,
    steps,
    uploads,
    waves,
)
from seatwise.streaming import departures, enrolment, roster, workbooks

JOB_MODULES = (
    runs,
    waves,
    preparation,
    pricing,
    randomization,
    outcomes,
    revisions,
    uploads,
    fieldwork,
    audits,
    estimates,
    steps,
    departures,
    enrolment,
    roster,
    workbooks,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
