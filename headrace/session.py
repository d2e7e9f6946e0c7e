"""Spark session configuration and helpers for running Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Keep the last value of a duplicate JSON key; otherwise Spark treats the whole document as malformed.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every batch of every stream runs the same generated code; these two settings let Spark compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "headrace") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also runs in any other Spark 4.1 session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Called automatically when reading a landed table."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Exceptions are raised only after all actions finish, so one failing table does not block the others.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value_once(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
