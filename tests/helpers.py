"""Test helpers for running queries and for reading and comparing their results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators.joins import MAX_BROADCAST_BYTES_SETTING
from fleetcast.operators.pieces import MIN_CHUNK_ROWS_SETTING

# Force small tables through the large-data code paths: chunked groups and no broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_CHUNK_ROWS_SETTING: "1",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def run_duckdb(data_dir: str, sql: str, **frames: pd.DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and the given DataFrames."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, frame in frames.items():
            connection.register(name, frame)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def side_by_side(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Run queries concurrently; yield a function that returns a query's result or raises its error.

    Query planning dominates on small tables, so this is much faster than running sequentially.
    """
    pool = ThreadPoolExecutor(4)
    futures = {
        q: pool.submit(lambda q=q: q(spark, data_dir).toArrow()) for q in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a table to a sorted pandas DataFrame with naive UTC timestamps."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    sorted_table = table.cast(pa.schema(fields)).sort_by(
        [(n, "ascending") for n, _ in sort_fields]
    )
    return sorted_table.to_pandas()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*map(to_pandas, tables), rtol=1e-9, atol=1e-9)
    actual_nulls, expected_nulls = (
        [column.null_count for column in t.columns] for t in tables
    )
    assert actual_nulls == expected_nulls


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def read_csv_parts(output_dir: Path) -> pd.DataFrame:
    """Read CSV part files in filename order, as a downstream consumer would."""
    return pd.concat(
        map(pd.read_csv, sorted(output_dir.glob("part-*.csv"))), ignore_index=True
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_executed_scans(spark: SparkSession, path: str) -> int:
    """Count the scans of ``path`` in the final plans of the session's recent queries."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList().takeRight(200)
    graphs = (
        status_store.planGraph(executions.apply(n).executionId())
        for n in range(executions.size())
    )
    node_lists = (graph.allNodes() for graph in graphs)
    return sum(
        path in nodes.apply(n).desc()
        for nodes in node_lists
        for n in range(nodes.size())
    )
