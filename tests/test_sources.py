"""Tests for sources and sinks: column resolution, output ordering and overwrite protection."""

import gzip
import os

import numpy as np
import pandas as pd
import pytest

from fleetcast import schema
from fleetcast.operators.weather import find_nearest_sites
from fleetcast.plans import preparation
from fleetcast.plans.outcome import JobPaths, log_report
from fleetcast.queries import data_folder
from fleetcast.session import unless_set
from fleetcast.sources import deliveries, tables
from fleetcast.sources.sinks import write_forecast
from tests.helpers import read_csv_parts, rows, to_pandas


def write_csv(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    return str(path)


def test_csv_reader_resolves_columns_by_name_and_converts_to_utc(spark, tmp_path):
    path = write_csv(
        tmp_path / "readings.csv",
        "x2,note,deviceType,timedate,deviceId",
        "0.5,a,19.0,2025-03-30 03:00:00+02:00,1",
        "NaN,b,7,2025-03-09 02:30:00,2",
        "inf,c,,2025-03-30T01:00,3",
        "oops,d,11,2025-03-30,4",
        "0.1,e,11,2025-03-30 01:00:00 UTC,5",
        "0.1,f,11,,6",
    )
    columns = ["row_id", "device_id", "timedate", "device_type", "x2", "rain"]
    actual = to_pandas(tables.read_telemetry(spark, path, columns))
    assert list(actual.columns) == columns[:-1]
    assert list(actual.device_id) == [1, 2, 3, 4, 5]
    assert (
        " ".join(actual.timedate.dt.strftime("%H:%M"))
        == "01:00 02:30 01:00 00:00 01:00"
    )
    np.testing.assert_array_equal(actual.device_type, [19, 7, np.nan, 11, 11])
    np.testing.assert_array_equal(actual.x2, [0.5, np.nan, np.nan, np.nan, 0.1])


def test_error_lists_missing_required_columns(spark, tmp_path):
    path = write_csv(tmp_path / "readings.csv", "deviceId,timedate,period,x2,x1")
    with pytest.raises(tables.MissingColumnsError, match="t1, temperature$"):
        tables.read_telemetry(spark, path, schema.SERIES_INPUT)


def test_string_ids_raise_unless_configured(spark, tmp_path):
    path = write_csv(
        tmp_path / "devices.csv", "longitude,deviceId,latitude", "20,pump-1.0,50"
    )
    with pytest.raises(Exception, match="deviceId is not a bigint: pump-1.0"):
        tables.read_devices(spark, path).collect()
    with unless_set(spark, {tables.DEVICE_ID_SETTING: "string"}):
        assert rows(tables.read_devices(spark, path)) == [("pump-1.0", 50, 20)]


def test_missing_registry_raises_only_when_required(spark, tmp_path):
    assert data_folder.devices(spark, str(tmp_path), required=False) is None
    with pytest.raises(FileNotFoundError, match="registry"):
        data_folder.devices(spark, str(tmp_path))
    write_csv(tmp_path / "devices.csv", "deviceId,latitude,longitude", "1,50,NaN")
    assert rows(data_folder.devices(spark, str(tmp_path))) == [(1, 50, None)]


@pytest.mark.parametrize("single_file", [False, True])
def test_write_forecast_sorts_numerically_and_overwrites_output(
    spark, tmp_path, single_file
):
    output = tmp_path / "new" / "forecast"
    forecast = spark.range(60, numPartitions=4).selectExpr(
        "id * 7 % 30 AS device_id",
        "2025D AS year",
        "10 - id div 30 AS month",
        "id / 3 AS prediction",
    )
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_forecast(forecast.where("device_id > 5"), str(output))
        write_forecast(forecast, str(output), single_file)
    written = read_csv_parts(output)
    assert (len(list(output.glob("part-*"))) == 1) == single_file
    assert list(written.columns) == ["deviceId", "year", "month", "prediction"]
    assert written.year.dtype == "int64"
    assert list(zip(written.deviceId, written.month)) == rows(
        forecast, "device_id", "month"
    )
    assert rows(tables.read_forecast(spark, str(output))) == rows(forecast)


def test_rejects_output_path_containing_input(spark, tmp_path):
    source = f"{tmp_path}/data/draft.csv"
    JobPaths(source, f"{tmp_path}/data/draft").check(spark)
    for output in (source, f"{tmp_path}/data/", f"file:{tmp_path}/other/../data"):
        with pytest.raises(ValueError, match="would overwrite"):
            JobPaths(source, output).check(spark)


def test_directory_with_unrelated_files_is_not_overwritten(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_forecast(data_folder.load_draft_forecasts(spark, odd_dir), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_ingest_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    # The malformed row is synthetic test data.
    write_csv(
        input_dir / "a.csv",
        "x2,timedate,deviceId",
        "0.2,2025-01-01 00:00:00,2",
        "0.3,soon,3",
    )
    older_file = write_csv(
        input_dir / "b.csv", "\ufeffdeviceId,timedate,x2", "1,2025-01-01T00:00:00Z,0.1"
    )
    os.utime(older_file, (0, 0))
    for _ in range(2):
        table, quarantine = preparation.ingest(
            spark, str(input_dir), f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )
    assert rows(table, "file_id", "line_no", "device_id", "x2") == [
        (1, 2, 1, 0.1),
        (2, 2, 2, 0.2),
    ]
    assert rows(quarantine) == [(2, 3, "bad_time", "0.3,soon,3")]


def test_ingest_reads_all_supported_files_and_rejects_unsupported(spark, tmp_path):
    def make_csv_lines(*devices):
        return [
            "deviceId,timedate",
            *(f"{device},2025-01-01 00:00:00\r" for device in devices),
            "",
        ]

    input_dir = tmp_path / "in box"
    outputs = (f"{tmp_path}/table", f"{tmp_path}/quarantine")
    write_csv(input_dir / "a.csv", *make_csv_lines(*range(2, 2502)))
    write_csv(input_dir / "B.CSV", *make_csv_lines(2))
    write_csv(input_dir / "sub" / "d.csv", *make_csv_lines(2, 3))
    write_csv(input_dir / "header.csv", *make_csv_lines())
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(make_csv_lines(2, 3, 4)).encode())
    )
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        table, quarantine = preparation.ingest(spark, str(input_dir), *outputs)
        headers = deliveries.check_headers(
            deliveries.read_deliveries(spark, str(input_dir))
        )
    assert table.count() == table.where("device_id = line_no").count() == 2506
    assert quarantine.isEmpty()
    line_counts = {
        "B.CSV": 1,
        "a.csv": 2500,
        "c.csv.gz": 3,
        "d.csv": 2,
        "header.csv": 0,
    }
    assert rows(headers, "file_name", "data_lines") == list(line_counts.items())

    write_csv(input_dir / "sub" / "e.csv.zip", *make_csv_lines(2))
    with pytest.raises(ValueError, match="e.csv.zip"):
        preparation.ingest(spark, str(input_dir), *outputs)


def test_row_ids_are_ordered_by_file_path_and_position(spark, tmp_path):
    for name, devices in {
        "1.csv": range(1, 4),
        "2.csv": range(4, 900),
        "sub/0.csv": [900],
    }.items():
        write_csv(
            tmp_path / name, "deviceId,timedate", *(f"{n},2025-01-01" for n in devices)
        )
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = tables.read_telemetry(
            spark, str(tmp_path), ["row_id", "device_id", "timedate"]
        )
    assert rows(actual, "row_id", "device_id") == [(n, n) for n in range(1, 901)]


def test_long_report_is_logged_without_truncation(spark, caplog):
    with caplog.at_level("INFO", "fleetcast"):
        log_report("long", spark.range(150).selectExpr("concat('entry_', id) AS name"))
    assert caplog.text.count("entry_") == 150


def test_skipped_files_are_reported_with_missing_columns(spark, odd_dir, tmp_path):
    files = data_folder.load_delivered_files(spark, odd_dir)
    preparation.build_daily_panel_from_deliveries(files, str(tmp_path))
    skipped = dict(
        rows(spark.read.parquet(str(tmp_path)), "file_id", "missing_columns")
    )
    assert sorted(skipped) == [20, 30, 40, 60, 70]
    assert skipped[20] == "period,t1,temperature,x1"


def test_union_of_stored_and_rejected_rows_matches_input(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/hourly_readings.parquet"
    for _ in range(2):
        stored = preparation.split(
            spark, source, f"{tmp_path}/store", f"{tmp_path}/aside"
        )
    combined = stored.unionByName(spark.read.parquet(f"{tmp_path}/aside"))
    assert rows(combined, "row_id") == rows(spark.read.parquet(source), "row_id")
    assert (tmp_path / "store" / "period=train" / "device_type=19").is_dir()


@pytest.mark.parametrize("max_listed", [1000, 0], ids=["list", "grid"])
def test_nearest_site_matches_brute_force(spark, max_listed):
    rng = np.random.default_rng(3)
    site_coords = rng.integers(-8, 8, (25, 2)).astype(float)
    device_coords = np.vstack([rng.integers(-20, 20, (80, 2)) / 2, [[80, -170]]])
    sites, devices = (
        spark.createDataFrame(
            pd.DataFrame(coords).reset_index(), [key, *schema.COORDINATES]
        )
        for coords, key in ((site_coords, "site_id"), (device_coords, "device_id"))
    )
    expected = ((device_coords[:, None] - site_coords) ** 2).sum(axis=2).argmin(axis=1)
    assert rows(find_nearest_sites(devices, sites, max_listed)) == list(
        enumerate(expected)
    )
