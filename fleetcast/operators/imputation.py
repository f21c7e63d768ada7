"""Impute missing values from fleet-wide medians or a device's own history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.quantiles import exact_quantiles
from fleetcast.operators.selection import is_future, is_train, get_existing_columns


def weighted_medians(
    tables: Sequence[DataFrame], columns: Sequence[str], weight: str
) -> dict[str, float]:
    """Compute the median of each statistic, weighted by reading count.

    Each of ``columns`` is in one of ``tables``, whose rows each represent ``weight`` readings. The
    result equals a median over the readings, without scanning them. All-null columns are
    omitted.
    """
    unpivoted = reduce(
        DataFrame.unionByName,
        (
            table.unpivot(
                weight, get_existing_columns(table, columns), "statistic", "value"
            )
            for table in tables
        ),
    )
    medians = exact_quantiles(
        unpivoted, "value", {"median": 0.5}, by="statistic", weight=weight
    )
    return dict(medians.collect())


def impute_median(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill null statistics with fleet-wide medians for devices and types without history."""
    fill_values = {name: medians[name] for name in get_existing_columns(df, medians)}
    return df.fillna(fill_values) if fill_values else df


def impute_from_history(daily_df: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Fill null regressors on future days with the device's mean over its training days.

    Adds ``filled_count`` and keeps only the training and future days of devices with training data.
    A device has at most three such rows per calendar day, so window partitions stay small.
    """
    device_window = Window.partitionBy("device_id")
    train_means = {
        f"_usual_{r}": F.avg(F.when(is_train(), F.col(r))).over(device_window)
        for r in regressors
    }
    filled_count_sql = " + ".join(
        f"int({r} IS NULL AND _usual_{r} IS NOT NULL)" for r in regressors
    )
    return (
        daily_df.filter(is_train() | is_future())
        .withColumns(
            {**train_means, "_trained": F.bool_or(is_train()).over(device_window)}
        )
        .filter("_trained")
        .withColumn(
            "filled_count", F.when(is_future(), F.expr(filled_count_sql)).otherwise(0)
        )
        .withColumns(
            {
                r: F.coalesce(r, F.when(is_future(), F.col(f"_usual_{r}")))
                for r in regressors
            }
        )
        .select(*daily_df.columns, "filled_count")
    )
