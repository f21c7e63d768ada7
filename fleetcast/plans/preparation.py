"""ETL jobs that transform raw device data into input tables for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.concurrency import run_concurrently
from fleetcast.operators import rollups
from fleetcast.operators.selection import (
    get_latest_rows,
    nullify_non_finite,
    get_existing_columns,
)
from fleetcast.operators.weather import attach_weather, find_nearest_sites
from fleetcast.plans.outcome import log, log_report
from fleetcast.session import SORTED_SCAN_SETTINGS, unless_set
from fleetcast.sources import deliveries, tables
from fleetcast.sources.keyed_table import KeyedTable
from fleetcast.sources.sinks import validate_output_paths, write_csv, write_table
from fleetcast.workspace import cached, materialize


def ingest(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest delivered CSV files from a directory or a table of files.

    Write valid readings to ``table`` and rejected lines to ``quarantine``, and return both.
    Both outputs are overwritten, so reruns are idempotent.
    """
    validate_output_paths(spark, [table, quarantine], [source])
    with cached(_parse_deliveries(spark, source)) as lines:
        accepted = write_table(deliveries.filter_accepted_lines(lines), table)
        return accepted, write_table(
            deliveries.filter_rejected_lines(lines), quarantine
        )


def build_daily_panel_from_deliveries(files: DataFrame, skipped_path: str) -> DataFrame:
    """Build the daily panel directly from delivered files, parsing only the required columns.

    Files that lack a required column are skipped and recorded, along with their missing columns,
    in a table at ``skipped_path``.
    """
    valid_files, skipped_files = deliveries.split_by_header(files, schema.SERIES_INPUT)
    by_reason = write_table(skipped_files, skipped_path).groupBy("missing_columns")
    log_report(
        f"skipped files, listed in {skipped_path}",
        by_reason.agg(F.count("*").alias("files")),
    )
    lines = deliveries.parse_lines(valid_files, schema.SERIES_INPUT)
    return rollups.daily_rollup(deliveries.filter_accepted_lines(lines))


def make_hourly(
    spark: SparkSession, raw: str, devices: str, sites: str, weather: str, output: str
) -> DataFrame:
    """Write hourly means of five-minute readings, enriched with their period and local weather."""
    validate_output_paths(spark, [output], [raw, devices, sites, weather])
    return write_table(
        _build_hourly_from_raw(spark, raw, devices, sites, weather), output
    )


def split(spark: SparkSession, source: str, store: str, set_aside: str) -> DataFrame:
    """Write hourly readings partitioned by period and device type, and return the stored table.

    Rows with an unknown period or a null device type go to ``set_aside``. Each task writes its own
    rows without a shuffle, so a skewed device type is never concentrated in one task.
    """
    validate_output_paths(spark, [store, set_aside], [source])
    return _write_splits(tables.read_hourly_as_stored(spark, source), store, set_aside)[
        0
    ]


def assemble(
    spark: SparkSession,
    files: str,
    raw: str,
    devices: str,
    sites: str,
    weather: str,
    output: str,
) -> DataFrame:
    """Merge deliveries and hourly means of five-minute readings, deduplicated by device and time.

    Delivered rows take precedence over means, and later delivered rows over earlier ones. Under
    ``output``, write ``store`` and ``set_aside`` (as in :func:`split`), ``quarantine`` and a CSV
    ``export`` of all rows; a rerun overwrites them. Return all stored rows with a ``source``
    column and a ``set_aside`` flag.
    """
    validate_output_paths(spark, [output], [files, raw, devices, sites, weather])
    hourly_means = _build_hourly_from_raw(
        spark, raw, devices, sites, weather
    ).withColumn("source", F.lit("raw"))
    with cached(_parse_deliveries(spark, files)) as lines:
        write_table(
            deliveries.filter_rejected_lines(lines).distinct(), f"{output}/quarantine"
        )
        delivered = deliveries.filter_accepted_lines(lines).withColumn(
            "source", F.lit("file")
        )
        combined = delivered.unionByName(hourly_means, allowMissingColumns=True)
        deduplicated = get_latest_rows(
            combined, ("device_id", "timedate"), schema.LINE_KEY
        )
        deduplicated = materialize(
            deduplicated.select(*schema.READING_COLUMNS, "source")
        )
    valid_rows, invalid_rows = _write_splits(
        deduplicated, f"{output}/store", f"{output}/set_aside"
    )
    write_csv(
        deduplicated.toDF(*map(schema.csv_name, deduplicated.columns)),
        f"{output}/export",
    )

    result = valid_rows.withColumn("set_aside", F.lit(False))
    result = result.unionByName(invalid_rows.withColumn("set_aside", F.lit(True)))
    period = (
        F.when(~F.col("set_aside"), F.col("period"))
        .otherwise("set aside")
        .alias("period")
    )
    log_report(
        "readings",
        result.groupBy(period, "device_type").agg(F.count("*").alias("readings")),
    )
    return result


def get_current_readings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that keeps the most recently ingested reading per device and timestamp."""
    return KeyedTable(spark, path, key=("device_id", "timedate"), version=("row_id",))


def upsert(spark: SparkSession, source: str, table: str) -> None:
    """Upsert a batch of late, re-sent or corrected readings into the current readings table.

    If the batch has no ``row_id``, its IDs continue from the table's maximum, so its rows count
    as the latest versions. See :func:`get_current_readings_table`.
    """
    target_table = get_current_readings_table(spark, table)
    batch = tables.read_numbered(spark, source)
    if (
        target_table.exists()
        and "row_id" not in tables.read_hourly_as_stored(spark, source).columns
    ):
        max_row_id = target_table.read().agg(F.max("row_id")).first()[0] or 0
        batch = batch.withColumn("row_id", F.col("row_id") + max_row_id)
    target_table.merge(batch)


def compact(spark: SparkSession, table: str) -> list[str]:
    """Compact the current readings table for faster reads; return directories safe to delete."""
    target_table = get_current_readings_table(spark, table)
    target_table.compact()
    superseded_dirs = target_table.superseded()
    for directory in superseded_dirs:
        log.info("no longer needed: %s", directory)
    return superseded_dirs


def export(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export the current readings table as plain Parquet, which any job can read."""
    validate_output_paths(spark, [output], [table])
    return write_table(get_current_readings_table(spark, table).read(), output)


def _parse_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Parse delivered files, keeping the raw text only for rejected lines."""
    lines = deliveries.parse_lines(deliveries.read_deliveries(spark, source))
    return lines.withColumn(
        "text", F.when(F.col("status") != deliveries.STATUS_OK, F.col("text"))
    )


def _build_hourly_from_raw(
    spark: SparkSession, raw: str, devices: str, sites: str, weather: str
) -> DataFrame:
    hourly = rollups.assign_periods(
        rollups.hourly_rollup(tables.read_raw_telemetry(spark, raw))
    )
    weather_sites = nullify_non_finite(
        tables.read_columns(spark, sites, schema.WEATHER_SITE_COLUMNS)
    )
    observations = tables.read_columns(
        spark, weather, schema.HOURLY_WEATHER_COLUMNS, schema.OPTIONAL_WEATHER
    )
    device_sites = find_nearest_sites(
        tables.read_devices(spark, devices), weather_sites
    )
    enriched = attach_weather(hourly, device_sites, nullify_non_finite(observations))
    return enriched.select(
        *get_existing_columns(enriched, schema.READING_COLUMNS), "readings", "site_id"
    )


def _write_splits(readings: DataFrame, store: str, set_aside: str) -> list[DataFrame]:
    is_valid = F.col("period").isin(*schema.PERIODS) & F.col("device_type").isNotNull()
    with unless_set(readings.sparkSession, SORTED_SCAN_SETTINGS):
        return run_concurrently(
            readings.sparkSession,
            [
                lambda: write_table(
                    readings.filter(is_valid), store, ["period", "device_type"]
                ),
                lambda: write_table(
                    readings.filter(~is_valid.eqNullSafe(True)), set_aside
                ),
            ],
        )
