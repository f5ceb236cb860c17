"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics.
"""

import atexit
import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from undertone.sources.files import FileSystem

# Vector elements rarely repeat, so dictionary encoding only adds overhead.
PARQUET_OPTIONS = {"parquet.enable.dictionary#vector.list.element": "false"}

# Unless this is enabled, Spark keeps the shuffle files of completed jobs until the next garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the library's directory on shared storage. A checkpoint directory is required except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        # Spark creates this directory for the application and deletes it on shutdown.
        root = f"file://{SparkFiles.getRootDirectory()}"
    return f"{root.rstrip('/')}/undertone"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is deleted when its ``scratch_scope`` or the program exits."""
    path = f"{shared_folder(spark)}/scratch/{prefix}-{uuid4().hex}"
    _register_cleanup(FileSystem(spark, path).remove, path)
    return path


def scratch_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until its ``scratch_scope`` or the program exits. The caller must check the value's size."""
    broadcast = spark.sparkContext.broadcast(value)
    if _scope.get(None):
        _register_cleanup(broadcast.destroy)
    return broadcast


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this block, unless the session already configures it."""
    with ExitStack() as cleanup:
        if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            cleanup.callback(spark.conf.unset, SHUFFLE_CLEANUP)
        yield


class ScratchTable:
    """A DataFrame written to a new scratch directory; ``rows`` reads it back, optionally in a different session."""

    def __init__(
        self,
        frame: DataFrame,
        partition_by: tuple[str, ...] = (),
        spark: SparkSession | None = None,
    ):
        spark = spark or frame.sparkSession
        self.path = new_scratch_path(spark, "table")
        self._partition_by = partition_by
        frame.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            self.path
        )
        self.rows = spark.read.schema(frame.schema).parquet(self.path)

    def append(self, frame: DataFrame) -> None:
        frame.write.options(**PARQUET_OPTIONS).partitionBy(*self._partition_by).parquet(
            self.path, "append"
        )
        self.rows = self.rows.sparkSession.read.schema(frame.schema).parquet(self.path)

    def discard(self) -> None:
        _run_ignoring_errors(
            FileSystem(self.rows.sparkSession, self.path).remove, self.path
        )

    def discard_partitions(self, *partitions: tuple[int, ...]) -> None:
        """Delete the given partitions, each specified by the values of the leading partition columns."""
        file_system = FileSystem(self.rows.sparkSession, self.path)
        for values in partitions:
            path_segments = (
                f"{column}={value:d}"
                for column, value in zip(self._partition_by, values)
            )
            _run_ignoring_errors(
                file_system.remove, "/".join([self.path, *path_segments])
            )


def materialize(frame: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, for results that are reused or must not change."""
    return ScratchTable(frame, partition_by).rows


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside the block on exit.

    Save results before the block exits, or pass them to the yielded function, which materializes
    them outside the scope.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield lambda result: outer_context.copy().run(materialize, result)


def _register_cleanup(action: Callable[..., None], *arguments: object) -> None:
    (_scope.get().callback if _scope.get(None) else atexit.register)(
        _run_ignoring_errors, action, *arguments
    )


def _run_ignoring_errors(action: Callable[..., None], *arguments: object) -> None:
    """Run a cleanup action, suppressing Py4J and OS errors (e.g. a stopped JVM) so they cannot fail a finished job."""
    with suppress(Py4JError, OSError):
        action(*arguments)
