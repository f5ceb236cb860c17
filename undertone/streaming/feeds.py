"""Helpers for reading feeds as streams and writing each micro-batch's results exactly once."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.sources.files import FileSystem
from undertone.sources.scratch import ScratchTable, scratch_scope

CHANGE_SCHEMA = (
    "change_id bigint, doc_id bigint, change_kind string, journal_id bigint, subject string, title string, "
    "description string, changed_at timestamp, arrived_at timestamp"
)
REQUEST_SCHEMA = "request_id bigint, query_text string, top_n int, requested_at timestamp, arrived_at timestamp"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. No watermark is set, as new and redelivered rows can arrive arbitrarily late.

    State therefore grows without bound. Unless the session configures a state store, RocksDB keeps it on disk.
    """
    if not stream.sparkSession.conf.get(STATE_STORE, None):
        stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    return stream.dropDuplicates([key])


def start_batches(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, triggering every ``interval`` or, if unset, until caught up.

    Each batch is materialized once, so ``process_batch`` can read it repeatedly in the caller's session.
    Its scratch tables are deleted afterwards.
    """
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(ScratchTable(batch, spark=spark).rows, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


class BatchLog:
    """An append-only Parquet table partitioned by micro-batch. Appends are idempotent: replayed batches are skipped."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystem(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_path = f"{self._path}/batch={batch_id}"
        if not self._files.exists(partition_path):
            # Spark's readers ignore names that start with an underscore.
            staging_path = f"{self._path}/_draft-{uuid4().hex}"
            df.write.parquet(staging_path)
            self._files.publish(staging_path, partition_path)

    def read(self) -> DataFrame:
        if not self._files.exists(self._path):
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path).drop("batch")
