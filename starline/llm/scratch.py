"""Disk use of jobs made of many steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let each step of a job delete its shuffle files when it is done.

    Otherwise they stay until the session collects garbage, and a job of many steps
    holds the shuffles of all of them.  ``job`` takes a DataFrame first; the session's
    own setting is put back afterwards.
    """

    @wraps(job)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(_CLEANUP)
        conf.set(_CLEANUP, "true")
        try:
            return job(docs, *args, **options)
        finally:
            conf.set(_CLEANUP, before)

    return run
