"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.operators.pieces import estimate_chunk_counts
from fleetcast.workspace import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.fleetcast.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
# Per-row overhead of a join's hash table in bytes, on top of eight bytes per column.
_ROW_OVERHEAD = 32
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check if ``lookup`` is small enough to broadcast, sizing variable-width values as strings."""
    row_bytes = F.lit(_ROW_OVERHEAD + 8 * len(lookup.columns)).cast("long")
    for name, dtype in lookup.dtypes:
        if dtype.startswith(_VARIABLE_WIDTH):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    max_bytes = lookup.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str = "device_id",
    spread_by: str = "row_id",
) -> DataFrame:
    """Left-join a materialized ``lookup`` that has at most one row per ``join_key``.

    A small lookup is broadcast to avoid shuffling ``df``. With a larger one, hot keys are
    salted by a hash of ``spread_by``, and only their lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, "left")
    hot_keys = F.broadcast(materialize(estimate_chunk_counts(df, join_key)))
    num_salts = F.coalesce("_pieces", F.lit(1))
    row_hash = F.xxhash64(spread_by)
    # Null keys never match, so those rows can be spread across all partitions.
    salt = F.when(F.isnull(join_key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(hot_keys, join_key, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.join(hot_keys, join_key, "left").withColumn(
        "_salt", exploded_salts
    )
    return salted_df.join(replicated_lookup, [join_key, "_salt"], "left").drop(
        "_pieces", "_salt"
    )


def join_stats(
    df: DataFrame, stats: DataFrame, join_key: str = "device_id"
) -> DataFrame:
    """Materialize ``stats`` so it is computed only once, then join it with :func:`join_lookup`."""
    return join_lookup(df, materialize(stats), join_key)


def join_locations(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add a ``registered`` flag and registry coordinates (null if unknown) to the readings."""
    registry = devices.select(*schema.DEVICES, F.lit(True).alias("registered"))
    return join_lookup(readings, registry).fillna({"registered": False})


def join_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a table of at most one row, such as a global aggregate, to every row."""
    scalar_subquery = single_row.select(F.struct("*")).scalar()
    return df.withColumn("_row", scalar_subquery).select(*df.columns, "_row.*")
