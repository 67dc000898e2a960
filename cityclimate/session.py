"""Spark session creation and configuration."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Options that must be set before Spark starts.
STARTUP_OPTIONS = {
    "spark.app.name": "cityclimate",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The application is single-user, so its sessions and streams can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh generates a hundred or more classes. Cache them so repeated stages (loads, loops) skip compilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Raw rows compress to a few bytes each, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cap the Arrow batch size, since Python workers receive long strings and whole files.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Let identical stages reuse generated code regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the plan description after every stage, which is slow in the detailed explain mode.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The jobs also run on any session supplied by the caller."""
    builder = SparkSession.builder.config(map={**STARTUP_OPTIONS, **(options or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so that it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Submit independent Spark actions concurrently, so that small jobs do not block each other.

    Returns the results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
