"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from contextlib import ExitStack

from fleetcast.operators.joins import MAX_BROADCAST_BYTES_SETTING, fits_broadcast
from fleetcast.queries import features, forecast_checks, panels, preparation, profiles
from fleetcast.queries.data_folder import load_delivered_files
from fleetcast.schema import DELIVERY_COLUMNS
from fleetcast.session import unless_set
from fleetcast.sources.deliveries import parse_lines
from tests import odd_fleet
from tests.helpers import get_physical_plan, to_pandas


def test_all_window_features_share_one_shuffle_and_one_sort(spark, odd_dir):
    for query in (features.long_rolling_features, features.lag_trend_features):
        plan = get_physical_plan(query(spark, odd_dir))
        assert plan.count("Exchange") == 1
        assert plan.count("Sort [") == 1
        assert "Python" not in plan


def test_chunked_row_numbering_does_not_recompute_windows(spark, odd_dir, as_if_huge):
    plan = get_physical_plan(features.rolling_features(spark, odd_dir))
    assert plan.count("Generate explode") == 1
    assert plan.count("FileScan") == 3


def test_wide_rows_over_byte_limit_are_not_broadcast(spark):
    narrow = spark.range(100)
    with unless_set(spark, {MAX_BROADCAST_BYTES_SETTING: "10000"}):
        assert fits_broadcast(narrow)
        assert not fits_broadcast(narrow.selectExpr("id", "sequence(1, 100) AS wide"))


def test_config_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        unless_set(spark, {"spark.fleetcast.test": "on"}) for _ in range(2)
    )
    with ExitStack() as outer:
        with first:
            outer.enter_context(second)
        assert spark.conf.get("spark.fleetcast.test", None) == "on"
    assert spark.conf.get("spark.fleetcast.test", None) is None


def test_device_join_reuses_window_shuffle(spark, odd_dir, as_if_huge):
    plan = get_physical_plan(features.basic_feature_table(spark, odd_dir))
    join_subplan = plan[plan.index("SortMergeJoin [device_id") :]
    assert "Exchange" not in join_subplan[: join_subplan.index("Window [")]


def test_row_features_do_not_shuffle(spark, odd_dir):
    for df in (
        features.calendar_features(spark, odd_dir),
        features.sensor_features(spark, odd_dir),
        features.temperature_features(spark, odd_dir),
    ):
        assert "Exchange" not in get_physical_plan(df)


def test_parsing_repartitions_only_large_files(spark, tmp_path):
    def make_csv(row_count):
        readings = (
            f"{line_no},2025-01-01 00:00:00" for line_no in range(2, row_count + 2)
        )
        return "\n".join(["deviceId,timedate", *readings])

    files = [
        (1, "a.csv", make_csv(50_000)),
        (2, "b.csv", make_csv(3_000)),
        (3, "c.csv", make_csv(5)),
    ]
    data_dir = odd_fleet.write(
        tmp_path, {"reading_files": odd_fleet.table(DELIVERY_COLUMNS, files)}
    )
    lines = parse_lines(load_delivered_files(spark, data_dir))
    actual = to_pandas(lines.selectExpr("*", "spark_partition_id() AS task"))
    assert len(actual) == 53_005
    assert (actual.device_id == actual.line_no).all()
    assert actual.task[actual.file_id > 1].nunique() == 1
    assert actual.task[actual.file_id == 1].value_counts().max() < 15_000


def test_small_registry_is_broadcast(spark, odd_dir):
    plan = get_physical_plan(preparation.attach_device_locations(spark, odd_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_scans_prune_unused_columns(spark, odd_dir):
    for query, expected_columns in (
        (profiles.device_hour_profile, "device_id,timedate,period,x2"),
        (panels.daily_panel, "device_id,timedate,period,t1,x1,x2,temperature"),
    ):
        plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, odd_dir)))
        assert f"FileScan parquet [{expected_columns}]" in plan


def test_period_and_time_filters_are_pushed_down(spark, odd_dir, capsys):
    forecast_checks.forecast_holdout_error(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(period,valid)" in plan
    assert "GreaterThanOrEqual(timedate," in plan
