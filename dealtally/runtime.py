"""Job runtime helpers: shared scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from dealtally.sources.filesystem import TemporaryFolder

P = ParamSpec("P")
T = TypeVar("T")

_SNAPSHOT_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
# Snapshots owned by the innermost running job decorated with releasing_snapshots.
_SCOPED_SNAPSHOTS: ContextVar[list[TemporaryFolder]] = ContextVar("taken")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, which ``spark.checkpoint.dir`` names.

    Only a single-process session may leave that unset, since a machine's own temporary folder is
    neither shared nor safe from the loss of a node.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory under :func:`get_scratch_root` that is deleted on application exit."""
    return TemporaryFolder(spark, get_scratch_root(spark), f"dealtally-{purpose}").path


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage and read them back.

    The snapshot truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so the data is broadcast only when it is small.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark), "dealtally-snapshot")
    _SCOPED_SNAPSHOTS.get([]).append(folder)
    rows.write.parquet(f"{folder.path}/rows")
    snapshot_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _SNAPSHOT_FOLDERS[snapshot_df] = folder
    return snapshot_df


def release_snapshots(*dfs: DataFrame) -> None:
    """Delete the files of snapshots that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _SNAPSHOT_FOLDERS:
            _SNAPSHOT_FOLDERS.pop(df).remove()


def releasing_snapshots(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to delete its snapshots on exit, except those a returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        snapshots, result = [], None
        token = _SCOPED_SNAPSHOTS.set(snapshots)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _SCOPED_SNAPSHOTS.reset(token)
            input_files = (
                _get_input_file_listing(result)
                if snapshots and isinstance(result, DataFrame)
                else ""
            )
            for folder in snapshots:
                if folder.path.rpartition("/")[2] in input_files:
                    _SCOPED_SNAPSHOTS.get([]).append(folder)
                else:
                    folder.remove()

    return wrapper


def _get_input_file_listing(rows: DataFrame) -> str:
    """Return the input file paths as one string to avoid a Py4J round trip per file."""
    array_utils = rows.sparkSession._jvm.org.apache.commons.lang3.ArrayUtils
    return array_utils.toString(rows._jdf.inputFiles())


def measured_snapshot(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return a :func:`snapshot` of ``rows`` and the named aggregates computed from it."""
    snapshot_df = snapshot(rows)
    metrics_df = snapshot_df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return snapshot_df, metrics_df.first().asDict()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor() as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
