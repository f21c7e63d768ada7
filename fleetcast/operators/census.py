"""Pre-aggregated reading statistics, computed once and reused throughout a tree model job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import utc
from fleetcast.operators.profiles import pooled_mean
from fleetcast.operators.selection import is_train, drop_null_device_types
from fleetcast.workspace import materialize


@dataclass(frozen=True)
class ReadingStats:
    """Reading counts and training label statistics by device, type, period and month."""

    cells: DataFrame
    rows: int
    train_rows: int

    @classmethod
    def take(cls, readings: DataFrame) -> ReadingStats:
        """Compute the statistics in a single scan of the readings."""
        label = F.when(is_train(), F.col("x2"))
        labelled_id = F.when(label.isNotNull(), F.col("row_id"))
        stats = materialize(
            readings.groupBy(
                "device_id", "device_type", "period", utc.month().alias("month")
            ).agg(
                F.count("*").alias("readings"),
                F.count(label).alias("labelled_rows"),
                F.avg(label).alias("use"),
                F.var_pop(label).alias("variance"),
                F.min(labelled_id).alias("first_row_id"),
                F.max(labelled_id).alias("last_row_id"),
            )
        )
        totals = stats.agg(
            F.sum("readings"), F.sum(F.when(is_train(), F.col("readings")))
        ).first()
        return cls(stats, *(total or 0 for total in totals))

    def readings_per(self, key: str) -> DataFrame:
        return self.cells.groupBy(key).agg(F.sum("readings").alias("readings"))

    def labels_per(self, *keys: str) -> DataFrame:
        """Return the training label count, mean ``use`` and row ID range, grouped by ``keys``."""
        return self.cells.groupBy(*keys).agg(
            F.sum("labelled_rows").alias("labelled_rows"),
            pooled_mean("use", "labelled_rows").alias("use"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
        )

    def type_stats(self) -> DataFrame:
        """Return the mean and sample standard deviation of training labels per device type."""
        means = self.labels_per("device_type").selectExpr(
            "device_type", "use AS dt_mean_x2"
        )
        sum_of_squares = F.expr(
            "sum(labelled_rows * (variance + pow(use - dt_mean_x2, 2)))"
        )
        stddev = F.sqrt(F.try_divide(sum_of_squares, F.sum("labelled_rows") - 1))
        stats = drop_null_device_types(self.cells).join(means, "device_type")
        return stats.groupBy("device_type", "dt_mean_x2").agg(stddev.alias("dt_std_x2"))
