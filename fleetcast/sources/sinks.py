"""Table and forecast writers. Each write overwrites only its own previous output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.operators.selection import select_forecast_columns, sort_forecast
from fleetcast.sources.storage import StoragePath

MAX_SINGLE_FILE_ROWS = 20_000_000


def validate_output_paths(
    spark: SparkSession, outputs: Iterable[str | None], inputs: Iterable[str | None]
) -> None:
    """Raise if overwriting an output path would delete an input or another output."""
    outputs = list(filter(None, outputs))
    inputs = list(filter(None, inputs))
    for output, other in (*product(outputs, inputs), *permutations(outputs, 2)):
        if StoragePath(spark, output).contains(other):
            raise ValueError(f"writing {output} would overwrite {other}")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, since an overwrite would delete it."""
    for entry in StoragePath(spark, path).glob("[^_.]*"):
        name = entry.rpartition("/")[2]
        if not name.startswith("part-") and "=" not in name:
            raise FileExistsError(f"{path} holds {name}, which is no earlier output")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers, preserving whitespace and microsecond precision."""
    check_replaceable(df.sparkSession, path)
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_forecast(forecast: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the forecast as CSV for downstream consumers: ``deviceId,year,month,prediction``.

    Rows are sorted by device, year and month across part files in filename order. ``single_file``
    writes one part file, and raises if the forecast is too large for a single task to write.
    """
    output_df = select_forecast_columns(forecast)
    if not single_file:
        output_df = sort_forecast(output_df)
    elif output_df.count() <= MAX_SINGLE_FILE_ROWS:
        output_df = output_df.repartition(1).sortWithinPartitions(
            *schema.FORECAST_COLUMNS
        )
    else:
        raise ValueError(
            f"a single file holds at most {MAX_SINGLE_FILE_ROWS} forecast rows"
        )
    write_csv(output_df.toDF(*map(schema.csv_name, output_df.columns)), path)
