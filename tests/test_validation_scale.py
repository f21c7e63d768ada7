"""Test that validation jobs on large tables run sequentially, holding one feature set at a time."""

import time

import pytest

from fleetcast.plans import validation
from fleetcast.plans.outcome import ForecastResult
from fleetcast.queries import data_folder
from fleetcast.session import unless_set


@pytest.fixture
def events(spark):
    with unless_set(spark, {"spark.fleetcast.trainingRowsAtOnce": "50"}):
        yield []


def make_slow_job(events, result):
    def job(*_):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return result

    return job


def test_large_backtest_runs_months_sequentially(spark, odd_dir, events, monkeypatch):
    monkeypatch.setattr(
        validation, "_backtest_month", make_slow_job(events, spark.range(1))
    )
    assert validation.backtest(data_folder.hourly(spark, odd_dir)).count() == 3
    assert events == ["start", "end"] * 3


def test_large_comparison_runs_methods_sequentially(
    spark, odd_dir, events, monkeypatch
):
    job = make_slow_job(
        events, ForecastResult(data_folder.load_draft_forecasts(spark, odd_dir), {})
    )
    for plan in ("monthly_model", "type_models", "device_series", "hour_profile"):
        monkeypatch.setattr(f"fleetcast.plans.{plan}.forecast", job)
    readers = (data_folder.hourly, data_folder.raw, data_folder.devices)
    validation.compare_methods(*(read(spark, odd_dir) for read in readers))
    assert events == ["start", "end"] * 6
