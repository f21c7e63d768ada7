"""Tests for window features, response slopes and feature tables."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetcast import schema
from fleetcast.operators import profiles, windows
from fleetcast.operators.horizon import fallback_grid
from fleetcast.plans.features import (
    BASIC,
    EXTENDED,
    TrainingStatistics,
    build_feature_table,
)
from fleetcast.queries import data_folder
from fleetcast.settings import Horizon
from tests.helpers import parse_utc, rows, to_pandas
from tests.odd_fleet import table


def make_training_readings(spark, records):
    """Build training readings with the same timestamp, so only ``row_id`` orders them."""
    full_records = [
        {
            "row_id": index,
            "timedate": parse_utc("2025-01-01"),
            "period": "train",
            **record,
        }
        for index, record in enumerate(records)
    ]
    return spark.createDataFrame(table(schema.HOURLY, full_records))


def compute_window_features(spark, features, *histories):
    records = [
        {"device_id": d, "t2": v} for d, values in enumerate(histories) for v in values
    ]
    result = windows.add_window_features(
        make_training_readings(spark, records), features
    )
    return (
        result.orderBy("row_id")
        .select(*(f.name for f in features))
        .toArrow()
        .to_pydict()
    )


def test_windows_ignore_nulls(spark):
    features = [
        windows.rolling_mean("t2", 3, "mean"),
        windows.rolling_std("t2", 3, "std"),
        windows.rolling_sum("t2", 3, "total"),
        windows.lag_diff("t2", 2, "change"),
    ]
    assert compute_window_features(spark, features, [None, 1, None, 3, None, 5]) == {
        "mean": [None, 1, 1, 2, 3, 4],
        "std": pytest.approx([0, 0, 0, math.sqrt(2), 0, math.sqrt(2)]),
        "total": [None, 1, 1, 4, 3, 8],
        "change": [0, 0, 0, 2, 0, 2],
    }


def test_lags_are_backfilled_within_each_device(spark):
    actual = compute_window_features(
        spark, [windows.lag_value("t2", 3)], [1, 2], [10, 20, 30, 40, 50]
    )
    assert actual == {"t2_lag_3h": [None, None, 10, 10, 10, 10, 20]}


def test_outlier_only_affects_windows_containing_it(spark):
    features = [
        windows.rolling_mean("t2", 24, "mean"),
        windows.rolling_std("t2", 24, "std"),
    ]
    actual = compute_window_features(spark, features, [1e100] + [1e6 + 0.1] * 30)
    assert actual["mean"][24:] == pytest.approx([1e6 + 0.1] * 7, abs=1e-8)
    assert actual["std"][24:] == pytest.approx([0] * 7, abs=1e-8)


@pytest.mark.usefixtures("as_if_huge")
def test_windows_match_pandas_across_chunk_boundaries(spark):
    rng = np.random.default_rng(1)
    series = pd.Series(rng.normal(size=900)).mask(rng.random(900) < 0.3)
    series[200:700] = np.nan
    features, expected = [], {}
    for size in (1, 7, 12, 36):
        rolling = series.rolling(size, min_periods=1)
        for feature, values in (
            (windows.rolling_mean("t2", size), rolling.mean()),
            (windows.rolling_std("t2", size, f"std{size}"), rolling.std().fillna(0)),
            (windows.lag_value("t2", size), series.shift(size).bfill()),
        ):
            features.append(feature)
            expected[feature.name] = values
    actual = compute_window_features(spark, features, series.replace(np.nan, None))
    pd.testing.assert_frame_equal(
        pd.DataFrame(actual), pd.DataFrame(expected), atol=1e-7
    )


def test_slopes_require_100_pairs_and_over_30_warm_pairs(spark):
    def make_piecewise(device_id, cold_count, warm_count):
        temperatures = [*range(-cold_count, 0), *range(11, 11 + warm_count)]
        return [
            {
                "device_id": device_id,
                "temperature": t,
                "x2": 2.0 * t if t < 0 else 5.0 * t,
            }
            for t in temperatures
        ]

    constant_temp = [
        {"device_id": 5, "temperature": 0.1, "x2": index} for index in range(100)
    ]
    records = [
        *make_piecewise(1, 99, 0),
        *make_piecewise(2, 100, 0),
        *make_piecewise(3, 70, 30),
        *make_piecewise(4, 69, 31),
        *constant_temp,
    ]
    actual = to_pandas(
        profiles.compute_response_slopes(make_training_readings(spark, records))
    ).set_index("device_id")
    assert list(actual.dev_temp_slope[[1, 2, 5]]) == pytest.approx([0, 2, 0])
    assert actual.dev_temp_warm_slope[3] == actual.dev_temp_slope[3]
    assert actual.dev_temp_warm_slope[4] == pytest.approx(5)


def test_imputation_weights_by_row_count_and_fallback_weights_devices_equally(spark):
    records = [{"device_id": 1, "x2": 1}] * 3 + [
        {"device_id": 2, "x2": 5},
        {"device_id": 3},
    ]
    readings = make_training_readings(spark, records)
    assert TrainingStatistics.fit(readings).medians["dev_mean_x2"] == 1
    fallbacks = fallback_grid(readings, Horizon(2025, (5,)), seasonal=True)
    assert rows(fallbacks.where("device_id = 3")) == [(3, 2025, 5, 3.0, "fleet_median")]


def test_feature_sets_have_documented_sizes():
    assert len(set(BASIC.names)) == len(BASIC.names) == 81
    assert len(set(EXTENDED.names)) == len(EXTENDED.names) == 118


def test_omits_features_for_missing_optional_columns(spark, odd_dir):
    readings = data_folder.hourly(spark, odd_dir).drop(*schema.READING_OPTIONAL_COLUMNS)
    omitted = set(EXTENDED.names) - set(build_feature_table(readings, EXTENDED).columns)
    assert omitted == {
        *schema.READING_OPTIONAL_COLUMNS,
        *schema.COORDINATES,
        *("t10_roll6h", "t10_roll24h", "t10_roll48h"),
        *("sunshine_rolling_6h", "sunshine_rolling_24h", "rain_last_24h"),
    }
