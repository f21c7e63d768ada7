"""Check that approximate and iterative results match brute force within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from fleetcast import schema
from fleetcast.models import median_line
from fleetcast.models.lines import fit_lad_lines
from fleetcast.operators.quantiles import QUARTILES
from fleetcast.queries import data_folder, profiles, quality
from tests.helpers import to_pandas


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(spark, data_dir):
    return to_pandas(data_folder.hourly(spark, data_dir))


def assert_quantile_rank(values, estimate, probability, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def compute_min_mae(x, y):
    """Return the minimum MAE of any linear fit.

    An optimal line passes through a data point, and its slope is the weighted median of the
    slopes from that point to the others.
    """
    errors = []
    for dx, dy in zip(x - x[:, None], y - y[:, None]):
        slopes = dy[dx != 0] / dx[dx != 0]
        weights = np.abs(dx[dx != 0])
        slope = np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
        errors.append(np.abs(dy - slope * dx).mean())
    return min(errors)


def assert_optimal_fit(fit, pairs):
    x = pairs.temperature.to_numpy()
    y = pairs.x2.to_numpy()
    assert fit.pairs == len(x)
    assert fit.mae == pytest.approx(
        np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-10
    )
    assert fit.mae <= compute_min_mae(x, y) * 1.001 + 1e-9


def test_device_quartiles(spark, data_dir, readings):
    labels = (
        readings.query("period == 'train'").dropna(subset="x2").groupby("device_id").x2
    )
    actual = to_pandas(quality.approx_device_medians(spark, data_dir)).set_index(
        "device_id"
    )
    assert actual.labelled_rows.to_dict() == labels.size().to_dict()
    for device_id, values in labels:
        for name, probability in QUARTILES.items():
            assert_quantile_rank(values, actual[name][device_id], probability, 0.01)


def test_type_and_month_quantiles(spark, data_dir, readings):
    labelled = readings.dropna(subset=["x2", "device_type"])
    times = labelled.timedate.dt
    labels = labelled.groupby(["device_type", times.year, times.month])
    actual = to_pandas(quality.approx_target_quantiles(spark, data_dir))
    actual = actual.set_index(["device_type", "year", "month"])
    assert actual.labelled_rows.to_dict() == labels.size().to_dict()
    for group, values in labels.x2:
        for percentile in (10, 50, 90, 99):
            assert_quantile_rank(
                values, actual[f"p{percentile}"][group], percentile / 100, 0.001
            )


def test_active_devices(spark, data_dir):
    raw = to_pandas(data_folder.raw(spark, data_dir)).dropna(
        subset=["device_id", "timedate"]
    )
    days = raw.timedate.dt.date
    actual = to_pandas(quality.approx_active_devices(spark, data_dir))
    assert dict(zip(actual.ds, actual.readings)) == days.value_counts().to_dict()
    for row in actual.itertuples():
        month_start = row.ds.replace(day=1)
        for estimate, start in (
            (row.day_devices, row.ds),
            (row.month_devices, month_start),
        ):
            exact = raw.device_id[days.between(start, row.ds)].nunique()
            assert estimate == pytest.approx(exact, rel=0.03)


def test_range_shift(spark, data_dir, readings):
    actual = to_pandas(quality.feature_range_shift(spark, data_dir))
    assert len(actual) == 3 * len(schema.MODEL_INPUTS)
    for row in actual.itertuples():
        segment = readings[readings.device_type == row.device_type]
        train = segment[row.feature][segment.period == "train"].dropna()
        future = segment[row.feature][segment.period.isin(["valid", "test"])].dropna()
        assert_quantile_rank(train, row.low, 0.01, 0.001)
        assert_quantile_rank(train, row.high, 0.99, 0.001)
        assert (row.train_values, row.future_values) == (len(train), len(future))
        assert row.below_count == (future < row.low).sum()
        assert row.above_count == (future > row.high).sum()


def test_lad_fit_requires_enough_pairs_and_varying_temperature(spark, odd_dir):
    readings = to_pandas(data_folder.hourly(spark, odd_dir))
    pairs = readings.query("period == 'train'").dropna(subset=["temperature", "x2"])
    eligible = {
        device_id: group
        for device_id, group in pairs.groupby("device_id")
        if len(group) >= 100 and group.temperature.nunique() > 1
    }
    actual = to_pandas(profiles.robust_temperature_response(spark, odd_dir))
    assert list(actual.device_id) == list(eligible)
    for fit in actual.itertuples():
        assert_optimal_fit(fit, eligible[fit.device_id])


def make_edge_case_data():
    rng = np.random.default_rng(5)
    x = rng.integers(-100, 200, 600) / 10
    linear_y = 0.2 - 0.01 * x
    cases = [
        (x, linear_y),
        (x, np.full(600, 0.1)),
        (x, linear_y + (rng.random(600) < 0.2) * 50),
        (x, linear_y + rng.standard_cauchy(600) / 100),
        (x, np.where(rng.random(600) < 0.5, linear_y, -linear_y)),
        (np.append(x[1:], 1e6), linear_y + rng.normal(0, 0.01, 600)),
        (np.append(np.zeros(599), 1), rng.integers(0, 3, 600) / 10),
    ]
    return pd.concat(
        pd.DataFrame({"device_id": device_id, "temperature": temperature, "x2": target})
        for device_id, (temperature, target) in enumerate(cases)
    )


def test_lad_fit_is_optimal_on_edge_cases(spark):
    pairs = make_edge_case_data()
    actual = to_pandas(fit_lad_lines(spark.createDataFrame(pairs)))
    assert len(actual) == pairs.device_id.nunique()
    for fit in actual.itertuples():
        assert_optimal_fit(fit, pairs[pairs.device_id == fit.device_id])


def test_unconverged_fit_does_not_affect_other_devices(spark, caplog):
    pairs = make_edge_case_data().query("device_id in (0, 2)")
    actual = to_pandas(fit_lad_lines(spark.createDataFrame(pairs), max_passes=1))
    converged, unconverged = actual.itertuples()
    assert_optimal_fit(converged, pairs[pairs.device_id == 0])
    subset = pairs[pairs.device_id == 2]
    residuals = (
        subset.x2 - unconverged.intercept - unconverged.slope * subset.temperature
    )
    assert unconverged.mae == pytest.approx(residuals.abs().mean())
    assert "1 devices are not proven" in caplog.text


def test_weighted_fit_matches_fit_on_repeated_points():
    rng = np.random.default_rng(8)
    x = rng.normal(size=40)
    y = rng.normal(size=40)
    counts = rng.integers(1, 6, 40)
    *_, error = median_line.fit(x, y, counts / counts.sum())
    assert error == pytest.approx(
        compute_min_mae(np.repeat(x, counts), np.repeat(y, counts))
    )
