"""Base class for streaming jobs: input schema, checkpointing and output table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcast.session import WIDE_ROW_SETTINGS, unless_set
from fleetcast.sources.keyed_table import KeyedTable
from fleetcast.sources.tables import get_declared_type

# There is no watermark, so aggregation state is never evicted. Store it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains one table, stored with its checkpoint under ``path``.

    A new instance with the same path resumes from the checkpoint. Merges are idempotent, so
    replaying a batch leaves the table unchanged.
    """

    columns: Sequence[str]
    key: Sequence[str]
    version: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.table = KeyedTable(spark, f"{path}/table", self.key, self.version)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self.table.merge(batch)

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using the job's declared schema."""
        schema_ddl = ", ".join(
            f"{name} {get_declared_type(self.spark, name)}" for name in self.columns
        )
        reader = self.spark.readStream.schema(schema_ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self.apply)
        )
        with _start_lock, unless_set(
            self.spark, {**_STATE_SETTINGS, **WIDE_ROW_SETTINGS}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()
