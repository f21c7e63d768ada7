"""Helpers for applying NumPy functions to a DataFrame in size-limited Arrow batches."""

from __future__ import annotations

import typing
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetcast.llm.arrays import iter_chunks, find_runs
from fleetcast.llm.texts import Texts

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough for a text block's per-word arrays to fit in the CPU cache.
BLOCK_BYTES = 256 << 10

Columns = Sequence[np.ndarray | pa.Array | list]


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def add_text_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    func: Callable[..., Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each block of complete texts.

    The first input is the text column, passed as :class:`Texts`. The rest are Arrow arrays.
    """
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_blocks(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice, texts in iter_text_blocks(text_array, block_bytes):
                columns = func(texts, *(array[row_slice] for array in extra_arrays))
                yield _record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter on its result.
    block_udf = F.arrow_udf(process_blocks, spark_schema).asNondeterministic()
    struct_col = temp_column_name()
    output_cols = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, block_udf(*input_cols))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)
    return df.mapInArrow(
        lambda batches: (
            _record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    target_rows: int = 1,
) -> DataFrame:
    """Group by integer ``keys`` and apply ``func`` to complete groups, batched to ``target_rows``.

    Batching avoids the per-call overhead that would dominate for small groups. The caller must
    ensure that each group fits in a single task's memory.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if buffer else batch
            group_starts, _ = find_runs(*(buffer[key].to_numpy() for key in keys))
            offset = 0
            while (
                group_index := np.searchsorted(group_starts, offset + target_rows)
            ) < len(group_starts):
                yield from func(buffer[offset : group_starts[group_index]])
                offset = group_starts[group_index]
            buffer = buffer[offset:]
        if buffer:
            yield from func(buffer)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), schema, process_groups
    )


def iter_text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) blocks of up to ``max_bytes``; a larger text gets its own block."""
    texts = Texts.of(column)
    for row_slice in iter_chunks(texts.bounds, max_bytes):
        yield row_slice, texts[row_slice]


def build_list_array(
    row_indices: np.ndarray, num_rows: int, values: pa.Array | dict[str, np.ndarray]
) -> pa.Array:
    """Build an array of ``num_rows`` lists from values or struct fields already sorted by row."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list array of spans into row indices, starts and ends, skipping null lists."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    return (
        row_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )


def _prepare_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    # Spark allows 64 MB batches by default, and the JVM and Python worker hold several copies.
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
