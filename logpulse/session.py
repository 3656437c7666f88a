"""SparkSession setup for the CLI, and caching, configuration and concurrency helpers for any session."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default timestamp encoding (INT96) has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task hold a day of per-minute sketches before it falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # One monitor micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "logpulse") -> SparkSession:
    """Return the active session, or start one with the recommended settings."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clone_with_settings(rows: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    """Return the batch or streaming DataFrame in a cloned session with `overrides`, leaving the original unchanged."""
    spark = rows.sparkSession
    view_name = f"logpulse_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value
    }
    for key, value in (inherited_conf | dict(overrides)).items():
        new_session.conf.set(key, str(value))
    rows.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_in_background(spark: SparkSession, action: Callable[[], object]) -> Future:
    """Start a Spark action on its own thread. It inherits the caller's job group, and is cancelled with it."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently. Once all finish, return their results or raise the first failure."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
