"""Ingestion queries for delivered files, hourly tables, dataset splits and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.operators.joins import join_locations
from fleetcast.operators.quality import summarize_splits
from fleetcast.plans import preparation
from fleetcast.queries import data_folder
from fleetcast.queries.sql_parts import (
    RAW_READINGS_CTE,
    FINITE_TEMPLATE,
    IS_FUTURE,
    MEAN_TEMPLATE,
    REGISTRY_CTE,
    UTC_TIME,
    format_select_list,
)
from fleetcast.sources import deliveries
from fleetcast.streaming.replay import in_arrival_order
from fleetcast.workspace import create_temp_dir

_FILES = r"""
split_files AS (
    SELECT file_id, file_name,
        regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n')
            AS lines
    FROM reading_files
),
files AS (
    SELECT *, [trim(n, ' ') FOR n IN string_split(lines[1], ',')] AS header FROM split_files
)"""

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)?"


def _parse_field_sql(name: str, pattern: str, kind: str) -> str:
    field_expr = f"trim(fields[list_position(header, '{name}')], ' ')"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {kind}) END"


def _missing_columns_sql(columns: tuple[str, ...]) -> str:
    csv_names = [schema.csv_name(column) for column in columns]
    return f"list_sort([n FOR n IN {csv_names} IF NOT list_contains(header, n)])"


def ingest_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into a typed table, quarantine invalid lines and return each line's status."""
    output_dir = create_temp_dir(spark, "ingest")
    source_path = data_folder.resolve_table_path(spark, data_dir, "reading_files")
    accepted, rejected = preparation.ingest(
        spark, source_path, f"{output_dir}/table", f"{output_dir}/rejected"
    )
    lines = accepted.withColumn("status", F.lit(deliveries.STATUS_OK))
    lines = lines.unionByName(rejected, allowMissingColumns=True)
    return lines.select(*schema.LINE_KEY, "status", *schema.READING_COLUMNS)


INGEST_READING_FILES_SQL = f"""
WITH {_FILES},
numbered AS (
    SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
),
fielded AS (SELECT *, string_split(line, ',') AS fields FROM numbered WHERE line_no > 1),
typed AS (
    SELECT file_id, line_no, len(fields) = len(header) AS whole,
        {_parse_field_sql("deviceId", _INTEGER, "BIGINT")} AS device_id,
        {_parse_field_sql("timedate", _TIME, "VARCHAR")} AS stamp,
        make_timestamp(epoch_us(
            try_cast(stamp || CASE WHEN len(stamp) = 19 THEN 'Z' ELSE '' END AS TIMESTAMPTZ)
        )) AS timedate,
        {_parse_field_sql("period", ".+", "VARCHAR")} AS period,
        {_parse_field_sql("deviceType", _INTEGER, "INT")} AS device_type,
        {format_select_list(_parse_field_sql("@", _DECIMAL, "DOUBLE") + " AS @", schema.MEASUREMENTS)}
    FROM fielded WHERE line <> ''
),
judged AS (
    SELECT * REPLACE ({format_select_list(FINITE_TEMPLATE, schema.MEASUREMENTS)}),
        CASE WHEN NOT whole THEN 'field_count' WHEN device_id IS NULL THEN 'bad_device'
             WHEN timedate IS NULL OR stamp LIKE '0000%' THEN 'bad_time' ELSE 'ok' END AS status
    FROM typed
)
SELECT file_id, line_no, status, {format_select_list("CASE WHEN status = 'ok' THEN @ END AS @", schema.READING_COLUMNS)}
FROM judged
"""


def check_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing and unknown columns, and which forecasts it supports."""
    return deliveries.check_headers(data_folder.load_delivered_files(spark, data_dir))


CHECK_READING_FILES_SQL = f"""
WITH {_FILES}
SELECT file_id, file_name,
    coalesce(array_to_string({_missing_columns_sql(schema.READING_REQUIRED_COLUMNS)}, ','), '') AS missing_mandatory,
    coalesce(array_to_string({_missing_columns_sql(schema.READING_OPTIONAL_COLUMNS)}, ','), '') AS missing_optional,
    coalesce(array_to_string(list_sort(list_distinct([
        n FOR n IN header IF NOT list_contains({["", *map(schema.csv_name, schema.READING_COLUMNS)]}, n)
    ])), ','), '') AS unknown_columns,
    len([line FOR line IN lines[2:] IF line <> '']) AS data_lines,
    data_lines > 0 AND len({_missing_columns_sql(schema.READING_REQUIRED_COLUMNS)}) = 0 AS tree_ready,
    data_lines > 0 AND len({_missing_columns_sql(schema.SERIES_INPUT)}) = 0 AS series_ready
FROM files
"""


def daily_panel_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel for the per-device models directly from delivered CSV files."""
    files = data_folder.load_delivered_files(spark, data_dir)
    return preparation.build_daily_panel_from_deliveries(
        files, f"{create_temp_dir(spark, 'panel')}/skipped"
    )


DAILY_PANEL_FROM_FILES_SQL = f"""
WITH {_FILES}
SELECT device_id, timedate::DATE AS ds, period, count(*) AS readings,
    avg(x2) AS x2, {format_select_list(MEAN_TEMPLATE, schema.SERIES_REGRESSORS)}
FROM ({INGEST_READING_FILES_SQL})
WHERE period IS NOT NULL
    AND file_id IN (SELECT file_id FROM files WHERE len({_missing_columns_sql(schema.SERIES_INPUT)}) = 0)
GROUP BY ALL
"""


def attach_device_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device coordinates to each reading, as both nullable and zero-filled columns."""
    readings = data_folder.hourly(spark, data_dir)
    devices = data_folder.devices(spark, data_dir)
    filled_columns = (
        F.coalesce(column, F.lit(0.0)).alias(f"{column}_filled")
        for column in schema.COORDINATES
    )
    return join_locations(readings, devices).select(
        "row_id", "device_id", "registered", *schema.COORDINATES, *filled_columns
    )


ATTACH_DEVICE_LOCATIONS_SQL = f"""
WITH {REGISTRY_CTE}
SELECT row_id, device_id, registry.device_id IS NOT NULL AS registered, latitude, longitude,
    {format_select_list("coalesce(@, 0) AS @_filled", schema.COORDINATES)}
FROM hourly_readings LEFT JOIN registry USING (device_id)
"""


def store_period_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings partitioned by period and device type, and summarise each split."""
    output_dir = create_temp_dir(spark, "splits")
    source_path = data_folder.resolve_table_path(spark, data_dir, "hourly_readings")
    return summarize_splits(
        preparation.split(
            spark, source_path, f"{output_dir}/store", f"{output_dir}/set_aside"
        )
    )


STORE_PERIOD_SPLITS_SQL = f"""
SELECT period, device_type, {IS_FUTURE} AS is_future, count(*) AS readings,
    count(*) FILTER (isfinite(x2)) AS labelled_rows, count(DISTINCT device_id) AS device_count,
    min(timedate) AS first_time, max(timedate) AS last_time
FROM (SELECT * REPLACE ({UTC_TIME}) FROM hourly_readings)
WHERE period IN ('train', 'valid', 'test') AND device_type IS NOT NULL
GROUP BY ALL
"""


def hourly_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five-minute readings by hour, join weather data and write the hourly table."""
    table_names = ("raw_readings", "devices", "weather_sites", "weather_hours")
    input_paths = (
        data_folder.resolve_table_path(spark, data_dir, name) for name in table_names
    )
    return preparation.make_hourly(
        spark, *input_paths, f"{create_temp_dir(spark, 'hourly')}/readings"
    )


HOURLY_FROM_RAW_SQL = f"""
WITH {RAW_READINGS_CTE}, {REGISTRY_CTE},
hours AS (
    SELECT device_id, date_trunc('hour', timedate) AS hour_start, count(*) AS readings,
        {format_select_list(MEAN_TEMPLATE, schema.AVERAGED_SENSORS)},
        {format_select_list("first(@ ORDER BY timedate, @) FILTER (@ IS NOT NULL) AS @", ["device_type", "x3"])}
    FROM captures GROUP BY ALL
),
nearest AS (
    SELECT device_id, (
        SELECT site_id FROM weather_sites s
        WHERE isfinite(s.latitude) AND isfinite(s.longitude)
        ORDER BY (s.latitude - d.latitude) ** 2 + (s.longitude - d.longitude) ** 2, site_id LIMIT 1
    ) AS site_id
    FROM registry d WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
weather AS (
    SELECT DISTINCT site_id, make_timestamp(epoch_us(timedate)) AS hour_start,
        {format_select_list(FINITE_TEMPLATE, schema.WEATHER)}
    FROM weather_hours
)
SELECT device_id, hour_start AS timedate,
    CASE WHEN hour_start < '2025-04-30 22:00' THEN 'train'
         WHEN hour_start < '2025-06-30 22:00' THEN 'valid' ELSE 'test' END AS period,
    device_type, {format_select_list("@", schema.MEASUREMENTS)}, readings, site_id
FROM hours LEFT JOIN nearest USING (device_id) LEFT JOIN weather USING (site_id, hour_start)
"""


def assemble_hourly_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one reading per device and timestamp, preferring delivered files to five-minute data."""
    table_names = (
        "reading_files",
        "raw_readings",
        "devices",
        "weather_sites",
        "weather_hours",
    )
    input_paths = (
        data_folder.resolve_table_path(spark, data_dir, name) for name in table_names
    )
    return preparation.assemble(
        spark, *input_paths, create_temp_dir(spark, "assembled")
    )


ASSEMBLE_HOURLY_STORE_SQL = f"""
SELECT {format_select_list("@", schema.READING_COLUMNS)}, source,
    NOT coalesce(period IN ('train', 'valid', 'test') AND device_type IS NOT NULL, false)
        AS set_aside
FROM (
    SELECT *, 'file' AS source FROM ({INGEST_READING_FILES_SQL}) WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT *, 'raw' AS source FROM ({HOURLY_FROM_RAW_SQL})
)
QUALIFY row_number() OVER (
    PARTITION BY device_id, timedate ORDER BY source, file_id DESC, line_no DESC
) = 1
"""


def upsert_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of readings into a table keyed by device and timestamp.

    The first batch is replayed at the end to simulate a retried delivery. This has no effect
    because the merge is idempotent.
    """
    table = preparation.get_current_readings_table(
        spark, create_temp_dir(spark, "current")
    )
    batches = in_arrival_order(
        data_folder.load_hourly_as_stored(spark, data_dir), "row_id", batches=3
    )
    for batch in (*batches, batches[0]):
        table.merge(batch)
    table.compact()
    return table.read()


UPSERT_HOURLY_READINGS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({UTC_TIME}) FROM hourly_readings)
QUALIFY row_id = max(row_id) OVER (PARTITION BY device_id, timedate)
"""
