"""Tests for per-device time series models: components, device eligibility and accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from fleetcast.queries import panels, training
from tests.helpers import run_duckdb, rows, to_pandas

DAILY_SCHEMA = "device_id long, ds date, period string, x2 double, x1 double"


@pytest.fixture(scope="module")
def daily(sample_dir):
    panel = to_pandas(run_duckdb(sample_dir, panels.DAILY_PANEL_SQL))
    return panel.assign(month=[day.month for day in panel.ds])


def make_daily_rows(
    device_id, train_days, future_days=3, x2=0.5, x1=lambda day: day % 5 / 10
):
    """Build daily train and test rows, with the test period starting on 1 May 2025."""
    return [
        (
            device_id,
            date(2025, 5, 1) + timedelta(day),
            "train" if day < 0 else "test",
            x2,
            x1(day),
        )
        for day in range(-train_days, future_days)
    ]


def test_daily_predictions_match_holdout_errors_and_beat_zero_baseline(
    spark, sample_dir, daily
):
    predicted = to_pandas(training.series_daily_predictions(spark, sample_dir)).merge(
        daily
    )
    routes = to_pandas(run_duckdb(sample_dir, panels.SERIES_ROUTING_SQL)).query(
        "status == 'fitted'"
    )
    assert predicted.groupby("device_id").size().to_dict() == dict(
        zip(routes.device_id, routes.future_days)
    )
    assert predicted.prediction.between(0, 2).all()
    validation = predicted.query("period == 'valid'")
    assert (
        validation.x2 - validation.prediction
    ).abs().mean() < 0.3 * validation.x2.mean()

    monthly_means = pd.concat(
        [
            validation.groupby(["device_id", "month"]).x2.mean(),
            predicted.query("month in (5, 6)")
            .groupby(["device_id", "month"])
            .prediction.mean(),
        ],
        axis=1,
    ).dropna()
    expected = (
        (monthly_means.x2 - monthly_means.prediction).abs().groupby("device_id").mean()
    )
    errors = training.series_holdout_error(spark, sample_dir)
    assert dict(rows(errors, "device_id", "mae")) == pytest.approx(expected.to_dict())


def test_components_match_model_structure(spark, sample_dir, daily):
    components = to_pandas(training.series_components(spark, sample_dir))
    components = components.merge(daily.query("period == 'train'").drop(columns="x2"))
    deviations = components.x2 - components.groupby("device_id").x2.transform("mean")
    assert ((components.x2 - components.fitted) ** 2).sum() < 0.2 * (
        deviations**2
    ).sum()
    for _, group in components.groupby("device_id"):
        ordinals = np.array([day.toordinal() for day in group.ds])
        by_weekday = group.weekly.groupby(ordinals % 7)
        assert by_weekday.std().fillna(0).max() < 1e-9
        assert len(by_weekday) < 7 or abs(by_weekday.mean().sum()) < 1e-9
        slopes = np.diff(group.trend) / np.diff(ordinals)
        assert (np.abs(np.diff(slopes)) > 1e-9).sum() <= 25
        design_matrix = np.column_stack(
            [np.ones(len(group)), group[["t1", "x1", "temperature"]]]
        )
        coefficients = np.linalg.lstsq(design_matrix, group.regressor_effect)[0]
        np.testing.assert_allclose(
            design_matrix @ coefficients, group.regressor_effect, atol=1e-9
        )
        assert abs(group.regressor_effect.mean()) < 1e-9
