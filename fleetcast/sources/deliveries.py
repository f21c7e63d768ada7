"""Read and parse delivered CSV exports with per-file headers.

Deliveries are a DataFrame of ``file_id``, ``file_name`` and ``content``. Files differ in column
order, line endings and timestamp format, which Spark's CSV reader cannot resolve per file. Each
header is parsed once and its column positions are attached to the file's lines. Only unusually
large files are shuffled.

Files read from a directory can be arbitrarily large, so they are split across rows. Each row holds
a block of lines prefixed with the header, and the block's line offset in ``lines_before``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.operators.joins import join_lookup
from fleetcast.operators.pieces import add_row_numbers
from fleetcast.session import get_shuffle_partitions
from fleetcast.sources.file_order import add_file_order_row_numbers
from fleetcast.sources.tables import is_csv, read_columns
from fleetcast.workspace import materialize

STATUS_OK = "ok"

# Files above this size are split into blocks of _BLOCK_LINES lines and parsed in parallel.
_LARGE_FILE_BYTES = 1_000_000
_BLOCK_LINES = 1_000

# Spark infers the compression codec from the file extension, which must be lowercase.
_CSV_NAME_PATTERN = r"(?i:\.csv)(\.(gz|bz2|deflate))?\z"
_MAX_REJECTED_FILES_SHOWN = 20

# Validate field formats explicitly, because Spark's casts are more permissive.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from a Parquet table or a directory of CSV files.

    Directories are read recursively, including compressed files. A non-CSV file name raises an
    error. As usual, Spark skips empty files and names starting with a dot or an underscore. File
    IDs are assigned in order of modification time, then path.
    """
    if is_csv(spark, path):
        return _read_blocks(spark, path)
    return read_columns(spark, path, schema.DELIVERY_COLUMNS)


def parse_lines(
    deliveries: DataFrame, columns: Sequence[str] = schema.READING_COLUMNS
) -> DataFrame:
    """Parse each non-empty data line into a row with its ``text``, ``status`` and typed values.

    Rejected lines have status ``field_count``, ``bad_device`` or ``bad_time``, and all their
    values are null. On ``ok`` lines, missing and unparseable values are null.
    """
    measurement_columns = [name for name in columns if name in schema.MEASUREMENTS]
    key_columns = [name for name in columns if name not in measurement_columns]
    files = _with_lines(deliveries).selectExpr(
        "file_id",
        "slice(lines, 2, size(lines)) AS lines",
        "lines_before" if "lines_before" in deliveries.columns else "0 AS lines_before",
        f"octet_length(content) > {_LARGE_FILE_BYTES} AS is_large",
        "size(header) AS width",
        *(f"{_column_index_sql(name)} AS at_{name}" for name in key_columns),
        f"array({', '.join(map(_column_index_sql, measurement_columns))}) AS positions",
    )
    status = (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(F.isnull("device_id"), "bad_device")
        .when(F.isnull("timedate"), "bad_time")
        .otherwise(STATUS_OK)
    )
    numbers = F.transform(F.transform("positions", _get_field), _parse_decimal)
    finite_numbers = F.transform(
        numbers, lambda number: F.when(F.abs(number) < math.inf, number)
    )
    value_exprs = {
        name: f"if(status = '{STATUS_OK}', {name}, null)" for name in key_columns
    }
    value_exprs |= {
        name: f"numbers[{index}]" for index, name in enumerate(measurement_columns)
    }
    select_exprs = (f"{value_exprs[name]} AS {name}" for name in columns)
    return (
        _repartition_large_files(files)
        .select("*", F.posexplode_outer("lines").alias("index", "text"))
        .withColumn("line_no", F.expr("bigint(lines_before + index + 2)"))
        .filter("text != ''")
        .withColumn("fields", F.split("text", ","))
        .withColumns(
            {
                name: _parse_key(name, _get_field(F.col(f"at_{name}")))
                for name in key_columns
            }
        )
        .withColumn("status", status)
        .withColumn("numbers", F.when(F.col("status") == STATUS_OK, finite_numbers))
        .selectExpr(*schema.LINE_KEY, "text", "status", *select_exprs)
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed readings with their source file ID and line number."""
    return lines.filter(F.col("status") == STATUS_OK).drop("status", "text")


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return lines.filter(F.col("status") != STATUS_OK).select(
        *schema.LINE_KEY, "status", "text"
    )


def check_headers(deliveries: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, and which forecasts can use it."""
    data_line_count = F.size(
        F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    )
    unknown_columns = F.array_except(
        F.array_remove("header", ""), _csv_column_names(schema.READING_COLUMNS)
    )

    def is_ready(required_columns: Sequence[str]) -> Column:
        return (F.col("data_lines") > 0) & (
            F.size(_missing_columns(required_columns)) == 0
        )

    files = _with_lines(deliveries).withColumn(
        "data_lines", data_line_count.cast("bigint")
    )
    if "lines_before" in deliveries.columns:
        blocks_by_file = files.groupBy("file_id", "file_name", "header")
        files = blocks_by_file.agg(F.sum("data_lines").alias("data_lines"))
    return files.select(
        "file_id",
        "file_name",
        _join_sorted_names(_missing_columns(schema.READING_REQUIRED_COLUMNS)).alias(
            "missing_mandatory"
        ),
        _join_sorted_names(_missing_columns(schema.READING_OPTIONAL_COLUMNS)).alias(
            "missing_optional"
        ),
        _join_sorted_names(unknown_columns).alias("unknown_columns"),
        "data_lines",
        is_ready(schema.READING_REQUIRED_COLUMNS).alias("tree_ready"),
        is_ready(schema.SERIES_INPUT).alias("series_ready"),
    )


def split_by_header(
    deliveries: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries that have all ``columns``, and a missing-column report for the rest."""
    checked = _with_lines(deliveries).withColumn(
        "missing_columns", _join_sorted_names(_missing_columns(columns))
    )
    files = (
        checked.filter("lines_before = 0")
        if "lines_before" in checked.columns
        else checked
    )
    return (
        checked.filter("missing_columns = ''").select(*deliveries.columns),
        files.filter("missing_columns != ''").select(
            "file_id", "file_name", "missing_columns"
        ),
    )


def _list_files_with_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path``, ``file_name`` and ``file_id`` of each file in a directory."""
    files = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name",
        "modificationTime AS changed",
    )
    non_csv_files = files.filter(~F.col("file_name").rlike(_CSV_NAME_PATTERN))
    if sample_paths := [
        file.path
        for file in non_csv_files.orderBy("path").take(_MAX_REJECTED_FILES_SHOWN)
    ]:
        raise ValueError(
            f"{non_csv_files.count()} delivered files are not CSV: {', '.join(sample_paths)}"
        )
    return materialize(
        add_row_numbers(files, None, ["changed", "path"], "file_id").drop("changed")
    )


def _read_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    files = _list_files_with_ids(spark, input_dir)
    raw_lines = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("line"),
    )
    lines = add_file_order_row_numbers(raw_lines, "line_no", per_file=True)
    headers = lines.filter("line_no = 1").join(files, "path").drop("line_no")
    line_offset = F.expr(f"(line_no - 2) div {_BLOCK_LINES} * {_BLOCK_LINES}")
    data_line = F.when(F.col("line_no") > 1, F.struct("line_no", "line"))
    blocks = lines.groupBy("path", line_offset.alias("lines_before")).agg(
        F.array_join(F.sort_array(F.collect_list(data_line))["line"], "").alias("body")
    )
    return join_lookup(
        blocks, materialize(headers), "path", spread_by="lines_before"
    ).select(
        "file_id",
        "file_name",
        F.concat("line", "body").alias("content"),
        "lines_before",
    )


def _with_lines(deliveries: DataFrame) -> DataFrame:
    """Add ``lines`` and ``header`` arrays, stripping the BOM and padding from header names."""
    lines = F.split(F.coalesce("content", F.lit("")), r"\r?\n")
    header_line = F.trim(F.regexp_replace(F.col("lines")[0], r"^\uFEFF", ""))
    return deliveries.withColumn("lines", lines).withColumn(
        "header", F.split(header_line, " *, *")
    )


def _repartition_large_files(files: DataFrame) -> DataFrame:
    """Split large files into blocks of ``lines``, repartition them and update ``lines_before``."""
    block_starts = f"sequence(1, greatest(size(lines), 1), {_BLOCK_LINES})"
    blocks = F.expr(
        f"transform({block_starts}, start -> slice(lines, start, {_BLOCK_LINES}))"
    )
    metadata_columns = [name for name in files.columns if name != "lines"]
    large_file_blocks = (
        files.filter("is_large")
        .select(*metadata_columns, F.posexplode_outer(blocks).alias("block", "lines"))
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "block")
        .withColumn("lines_before", F.expr(f"lines_before + block * {_BLOCK_LINES}"))
    )
    return files.filter("NOT is_large").unionByName(large_file_blocks.drop("block"))


def _column_index_sql(column: str) -> str:
    """Return SQL for a column's first zero-based index in the header, or -1 if it is missing."""
    return f"int(array_position(header, '{schema.csv_name(column)}')) - 1"


def _csv_column_names(columns: Iterable[str]) -> Column:
    return F.lit([schema.csv_name(column) for column in columns])


def _missing_columns(columns: Iterable[str]) -> Column:
    return F.array_except(_csv_column_names(columns), "header")


def _join_sorted_names(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")


def _get_field(position: Column) -> Column:
    return F.trim(F.get("fields", position))


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def _parse_key(column: str, text: Column) -> Column:
    data_type = schema.COLUMN_TYPES[column]
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "timestamp":
        return utc.parse_timestamp(F.regexp_extract(text, _TIMESTAMP_PATTERN, 0))
    return F.regexp_extract(text, _INTEGER_PATTERN, 0).try_cast(data_type)
