"""End-to-end tests for CLI jobs, from input files to output files."""

import pandas as pd
import pytest

from fleetcast import schema
from fleetcast.cli import main
from fleetcast.session import unless_set
from fleetcast.sources.tables import DEVICE_ID_SETTING
from tests import odd_fleet
from tests.helpers import read_csv_parts, rows

SMALL_TREE_ARGS = [
    "--trees",
    "1",
    "--leaves",
    "7",
    "--min-leaf-rows",
    "2",
    "--feature-share",
    "1",
]


@pytest.fixture
def fleet():
    return odd_fleet.build_hourly_table(
        [
            *odd_fleet.make_device_readings(1, 19, "2025-03-01", 300, 8),
            *odd_fleet.make_device_readings(2, 19, "2025-04-01", 200, 8),
        ]
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("hour-profile", []),
        ("series-plus", ["--min-days", "20"]),
        ("monthly-model", [*SMALL_TREE_ARGS, "--devices", "{folder}/devices.csv"]),
        (
            "ensemble",
            [*SMALL_TREE_ARGS, "--seeds", "1", "2", "--store", "{folder}/models"],
        ),
    ],
)
def test_forecasts_from_csv_with_string_ids(
    spark, tmp_path, fleet, caplog, job, options
):
    readings = fleet.drop_columns("row_id").to_pandas().rename(columns=schema.csv_name)
    readings["deviceId"] = "pump-" + readings.deviceId.astype(str)
    readings.to_csv(tmp_path / "readings.csv", index=False)
    (tmp_path / "devices.csv").write_text("deviceId,latitude,longitude\npump-1,50,20")

    paths = [
        f"{tmp_path}/readings.csv",
        f"{tmp_path}/forecast",
        "--reports",
        f"{tmp_path}/reports",
    ]
    options = [option.format(folder=tmp_path) for option in options]
    with unless_set(spark, {DEVICE_ID_SETTING: "string"}):
        main([job, *paths, "--months", "5", "7", *options], spark)

    forecast = read_csv_parts(tmp_path / "forecast")
    assert list(forecast.deviceId) == ["pump-1", "pump-1", "pump-2", "pump-2"]
    assert list(forecast.month) == [5, 7, 5, 7]
    assert list(forecast.prediction) == pytest.approx([0.15] * 4, abs=0.04)
    assert read_csv_parts(tmp_path / "reports" / "completeness").is_complete.all()
    assert "is_complete" in caplog.text


def test_rescale_does_not_modify_input(spark, tmp_path):
    draft = tmp_path / "draft.csv"
    text = "month,deviceId,year,prediction\n5,1,2025,0.95\n9,1,2025,0.5\n4,1,2025,0.5\n6,1,2025,"
    draft.write_text(text)
    main(
        ["rescale", str(draft), f"{tmp_path}/scaled", "--september-october", "0.5"],
        spark,
    )
    expected = pd.Series([0.5, 1.0, None, 0.25], name="prediction")
    pd.testing.assert_series_equal(
        read_csv_parts(tmp_path / "scaled").prediction, expected
    )
    assert draft.read_text() == text


def test_upsert_and_streaming_resume_from_previous_run(spark, tmp_path, fleet):
    input_dir = tmp_path / "inbox"
    stats_dir = tmp_path / "stats"
    for name, batch in (("first", fleet.slice(0, 350)), ("second", fleet.slice(350))):
        odd_fleet.write(input_dir, {name: batch})
        main(["upsert", f"{input_dir}/{name}.parquet", f"{tmp_path}/current"], spark)
        main(
            [
                "stream-stats",
                str(input_dir),
                f"{tmp_path}/stream",
                "--export",
                str(stats_dir),
            ],
            spark,
        )
    main(["compact", f"{tmp_path}/current"], spark)
    main(["export", f"{tmp_path}/current", f"{tmp_path}/plain"], spark)
    assert len(pd.read_parquet(tmp_path / "plain")) == 500
    assert rows(spark.read.parquet(str(stats_dir)), "device_id", "train_rows") == [
        (1, 183),
        (2, 90),
    ]


def test_chained_jobs_read_upstream_output(spark, odd_dir, tmp_path):
    names = (
        "raw_readings",
        "devices",
        "weather_sites",
        "weather_hours",
        "draft_forecasts",
    )
    *inputs, draft = (f"{odd_dir}/{name}.parquet" for name in names)
    main(["hourly", *inputs, f"{tmp_path}/hourly"], spark)
    main(["complete", draft, f"{tmp_path}/hourly", f"{tmp_path}/whole"], spark)
    main(["publish", f"{tmp_path}/whole", f"{tmp_path}/may", "--months", "5"], spark)
    published = read_csv_parts(tmp_path / "may")
    assert list(published.deviceId) == [1, 2, 3, 4, 6, odd_fleet.SHARED_ID]
    assert published.prediction.notna().all()


def test_query_prints_or_writes_result(spark, odd_dir, tmp_path, capsys):
    main(["query", "device_type_stats", odd_dir], spark)
    assert "dt_mean_x2" in capsys.readouterr().out
    main(
        ["query", "device_type_stats", odd_dir, "--output", f"{tmp_path}/stats"], spark
    )
    assert sorted(pd.read_parquet(tmp_path / "stats").device_type) == [7, 11, 19]


def test_preparation_jobs_accept_readings_without_row_ids(spark, odd_dir, tmp_path):
    def run_job(job, *paths):
        main([job, *(str(tmp_path / path) for path in paths)], spark)

    header = "deviceId,timedate,period,deviceType,x2"
    for name, records in {
        "first": [(1, 0.1), (1, 0.2), (2, 0.3)],
        "second": [(2, 0.4)],
    }.items():
        readings = (
            f"{device},2025-01-01 00:00:00,train,7,{x2}" for device, x2 in records
        )
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *readings]))
        run_job("ingest", f"{name}.csv", name, "rejected")
        run_job("upsert", name, "current")
    run_job("export", "current", "plain")
    run_job("split", "plain", "store", "aside")
    stored = pd.read_parquet(tmp_path / "store" / "period=train" / "device_type=7")
    assert sorted(zip(stored.device_id, stored.x2)) == [(1, 0.2), (2, 0.4)]

    names = (
        "reading_files",
        "raw_readings",
        "devices",
        "weather_sites",
        "weather_hours",
    )
    files, *inputs = (f"{odd_dir}/{name}.parquet" for name in names)
    run_job("hourly", *inputs, "hourly")
    run_job("assemble", files, *inputs, "all")
    sources = {
        "hourly": pd.read_parquet(tmp_path / "hourly"),
        "all/export": read_csv_parts(tmp_path / "all" / "export"),
    }
    for source, table in sources.items():
        run_job("split", source, "store", "aside")
        assert sum(
            len(pd.read_parquet(tmp_path / out)) for out in ("store", "aside")
        ) == len(table)


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("backtest HOURLY OUT --trees 1 --months 4", "month", [4]),
        (
            "error-curve HOURLY OUT --trees 5 --leaves 2 --every 2",
            "tree_count",
            [1, 3, 5],
        ),
        (
            "search HOURLY OUT --trees 1 --rates .5 --leaves 2 --losses absolute",
            "rate",
            [0.5] * 2,
        ),
        ("compare HOURLY HOURLY DEVICES OUT --trees 1", "place", [1, 2, 3, 4, 5, 6]),
        (
            "ablation HOURLY OUT --trees 1 --leaves 2",
            "feature_count",
            [69, 76, 82, 102, 116, 116],
        ),
        ("monthly-holdout HOURLY DEVICES OUT --trees 3", "tree_count", [3] * 7),
        (
            "train-stages HOURLY STORE OUT --trees 8 --leaves 2 --stop-after 1",
            "tree_count",
            [2],
        ),
        (
            "query monthly_model_holdout DATA --trees 2 --output OUT",
            "tree_count",
            [2] * 7,
        ),
    ],
)
def test_experiment_commands_accept_model_size_options(
    spark, tmp_path, fleet, command, column, expected
):
    registry = odd_fleet.table(schema.DEVICES, [(1, 50, 20)])
    data_dir = odd_fleet.write(
        tmp_path / "data", {"raw_readings": fleet, "devices": registry}
    )
    paths = {
        "DATA": data_dir,
        "HOURLY": f"{data_dir}/raw_readings.parquet",
        "DEVICES": f"{data_dir}/devices.parquet",
        "STORE": f"{tmp_path}/store",
        "OUT": f"{tmp_path}/out",
    }
    main([paths.get(arg, arg) for arg in command.split()], spark)
    assert sorted(pd.read_parquet(tmp_path / "out")[column]) == expected
