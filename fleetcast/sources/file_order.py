"""Assign row numbers in source file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.joins import join_lookup
from fleetcast.sources.sinks import write_table
from fleetcast.workspace import materialize, create_temp_dir


def add_file_order_row_numbers(
    df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a file scan by path and position, optionally restarting per file.

    Spark reads file splits largest first and generates consecutive IDs only within a task. Rows
    are staged with those IDs, then joined to per-split offsets to get the final row numbers.
    """
    split = F.struct(
        F.input_file_name().alias("path"), F.input_file_block_start().alias("start")
    )
    with_ids = df.withColumns(
        {"_split": split, "_serial": F.monotonically_increasing_id()}
    )
    staged = stage_as_parquet(with_ids)
    split_stats = staged.groupBy("_split").agg(
        F.max("_serial").alias("last"), F.count("*").alias("rows")
    )
    cumulative_window = Window.partitionBy(["_split.path"] if per_file else []).orderBy(
        "_split"
    )
    offsets = split_stats.select(
        "_split",
        (F.sum("rows").over(cumulative_window) - F.col("last")).alias("_shift"),
    )
    with_offsets = join_lookup(
        staged, materialize(offsets), "_split", spread_by="_serial"
    )
    return with_offsets.select(
        F.expr("_serial + _shift").alias(output_column), *df.columns
    )


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as temporary Parquet files for the lifetime of the application."""
    return write_table(df, f"{create_temp_dir(df.sparkSession, 'staged')}/rows")
