"""Helpers for running jobs concurrently or with temporary Spark config overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_jobs_concurrently(
    spark: SparkSession, source: str, *jobs: Callable[..., DataFrame], **options
) -> dict[str, pd.DataFrame]:
    """Return results keyed by job name. Jobs run concurrently, as one job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda job: job(spark, source, **options).toPandas(), jobs)
        return {job.__name__: result for job, result in zip(jobs, results)}


def fail(*_arguments, **_options) -> None:
    """Raise an error to simulate a failing step."""
    raise RuntimeError("failure made up for the test")
