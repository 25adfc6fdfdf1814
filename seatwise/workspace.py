"""Shared storage for intermediate results, so that jobs survive executor loss.

A scratch table lasts until the application ends, unless it is written within a ``scratch_scope``. The scope deletes it
once no retained DataFrame reads it, so that a loop keeps only the data for its current iteration.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.folders import delete_scratch_on_exit, delete_scratch_now

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
INPUT_BYTES_PER_FILE = 16 << 20
# Compaction requires a shuffle, which is only worthwhile if each output file replaces at least this many files.
MIN_FILES_TO_COMPACT = 4

Action = Callable[[], Any]
Arguments = ParamSpec("Arguments")


class ScratchTables:
    """Tracks the tables written within a ``scratch_scope`` that have not yet been deleted."""

    def __init__(self) -> None:
        self._sessions: dict[str, SparkSession] = {}

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete the tables in this scope that none of ``dfs`` scans, invalidating other DataFrames that read them.

        Tables from outside the scope are never affected. Scans inside subquery expressions are not detected.
        """
        if self._sessions:
            scanned_tables = {
                file.split("/")[-2] for df in dfs for file in df.inputFiles()
            }
            for path in [
                path
                for path in self._sessions
                if path.split("/")[-1] not in scanned_tables
            ]:
                delete_scratch_now(self._sessions.pop(path), path)


_active_scope: ContextVar[ScratchTables | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope() -> Iterator[ScratchTables]:
    """Track the scratch tables written in this block, including by the operators and concurrent actions it calls.

    Tables remaining on exit are transferred to the parent scope. If the block raises, all its tables are deleted.
    """
    parent_scope = _active_scope.get()
    scratch = ScratchTables()
    token = _active_scope.set(scratch)
    try:
        yield scratch
    except Exception:
        scratch.keep_only()
        raise
    finally:
        _active_scope.reset(token)
    if parent_scope is not None:
        parent_scope._sessions.update(scratch._sessions)


def releasing_scratch(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete, on return, any scratch tables it wrote that its result does not read."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as scratch:
            result = operator(*args, **kwargs)
            scratch.keep_only(result)
        return result

    return wrapper


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="seatwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/seatwise-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that Spark knows its actual size. Use this in loops.

    A checkpoint retains the size estimate of its original plan. Each self-join squares that estimate, so after a few
    dozen iterations it has millions of digits and query planning hangs.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    delete_scratch_on_exit(df.sparkSession, path)
    if (scratch := _active_scope.get()) is not None:
        scratch._sessions[path] = df.sparkSession
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Like ``materialize_table``, but compact a shuffle result not much larger than its inputs. Row order is lost.

    The shuffle partition count is tuned for a job's largest table. A small table would produce that many tiny files,
    each committed once and opened by every downstream step. It is therefore repartitioned based on its input size,
    with at least one file per core. Large tables and tables of unknown size are written without repartitioning.
    """
    spark = df.sparkSession
    max_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // MIN_FILES_TO_COMPACT
    )
    n_files = spark.sparkContext.defaultParallelism
    if n_files <= max_files:
        n_files = max(n_files, estimate_input_bytes(df) // INPUT_BYTES_PER_FILE + 1)
    return materialize_table(df.repartition(n_files) if n_files <= max_files else df)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Spark's estimate for ``df`` itself multiplies the sizes of join sides."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def task_count(spark: SparkSession) -> int:
    """Return enough tasks to use all cores. On a cluster, which may scale up, use at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for rows that are small but expensive to process.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into too few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


@contextmanager
def alongside(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits a Spark action asynchronously.

    On exit, wait for all submitted actions and then raise the first failure, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Action) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with alongside(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
