"""Working directories on shared cluster storage, and materialized intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from logpulse.filesystem import remove, resolve
from logpulse.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_step: ContextVar[list[DataFrame]] = ContextVar("made_in_step")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path below the shared folder that the session names in `spark.checkpoint.dir`."""
    return f"{_shared_folder(spark)}/logpulse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet to a new scratch directory on shared storage and read them back.

    This truncates the lineage, avoids recomputation and gives the optimizer accurate size statistics. The directory
    is deleted by `discard`, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_folder(spark, "scratch")
    rows.write.parquet(scratch_dir)
    file_system, path = resolve(spark, scratch_dir)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _scratch_folders[materialized_df] = scratch_dir
    _materialized_in_step.get([]).append(materialized_df)
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the scratch directories of `materialize` results that are no longer read. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_folders.pop(df, None):
            remove(df.sparkSession, scratch_dir)


def advance(rows: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Materialize `step(rows)`, then discard `rows` and the step's intermediates so scratch data doesn't accumulate."""
    intermediates = []
    context_token = _materialized_in_step.set(intermediates)
    try:
        result_df = step(rows)
    finally:
        _materialized_in_step.reset(context_token)
    materialized_df = materialize(result_df)
    discard(rows, *intermediates)
    return materialized_df


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _single_machine_folder()


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="logpulse-")
