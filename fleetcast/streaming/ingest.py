"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetcast import schema
from fleetcast.sources import deliveries
from fleetcast.sources.sinks import write_table
from fleetcast.streaming.job import StreamJob
from fleetcast.workspace import cached


class FileIngest(StreamJob):
    """Upsert readings by device and timestamp.

    For each key, keep the last valid line from the latest file that contains it.
    """

    columns = schema.DELIVERY_COLUMNS
    key = ("device_id", "timedate")
    version = schema.LINE_KEY

    def changes(self, stream: DataFrame) -> DataFrame:
        return deliveries.parse_lines(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            # A retried batch overwrites its own partition, so no line is quarantined twice.
            quarantine_path = f"{self.path}/quarantine/batch={batch_id}"
            write_table(deliveries.filter_rejected_lines(lines), quarantine_path)
            self.table.merge(deliveries.filter_accepted_lines(lines))

    def result(self) -> DataFrame:
        return self.table.read().select(*schema.READING_COLUMNS, *schema.LINE_KEY)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their text, status and batch ID."""
        return self.spark.read.parquet(f"{self.path}/quarantine")
