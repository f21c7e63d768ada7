"""Check that training limits the rows held in memory and the limit does not affect the models."""

import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from fleetcast.models import boosting, segments, training_set
from fleetcast.session import unless_set
from tests.helpers import assert_tables_equal, rows
from tests.odd_fleet import make_device_readings, build_hourly_table
from tests.test_trees import TINY_TREE_SETTINGS, write_training_set

SMALL_BATCH_CONF = {"spark.fleetcast.trainingRowsAtOnce": "50"}
STUMP_SETTINGS = replace(TINY_TREE_SETTINGS, trees=1, leaves=2)


@pytest.fixture(scope="module")
def readings(spark):
    """Return 40 labelled readings for each of two device types."""
    records = [
        *make_device_readings(1, 19, "2025-03-01", 40, 6),
        *make_device_readings(2, 7, "2025-03-01", 40, 6),
    ]
    return spark.createDataFrame(build_hourly_table(records))


def test_training_task_size_stays_bounded(spark):
    assert boosting.task_count(spark, 40_000) == 2
    assert boosting.task_count(spark, 10**8) == 400


def test_large_segments_train_sequentially_with_same_results(
    spark, readings, tmp_path, monkeypatch
):
    training = write_training_set(readings, tmp_path)
    variants = segments.seed_variants(STUMP_SETTINGS, [1, 2])
    concurrent_models = segments.fit_segment_models(training, variants)
    fit_trees = boosting.fit_trees
    events = []
    inputs = set()

    def spy_fit_trees(labelled, *settings):
        inputs.add(labelled)
        events.append(sum(df.storageLevel.useMemory for df in list(inputs)))
        time.sleep(0.1)
        events.append("done")
        return fit_trees(labelled, *settings)

    monkeypatch.setattr(boosting, "fit_trees", spy_fit_trees)
    with unless_set(spark, SMALL_BATCH_CONF):
        sequential_models = segments.fit_segment_models(training, variants)
    assert events == [1, "done"] * 4
    assert_tables_equal(
        *(
            segments.score_segments(training.rows, m, [1, 2])
            for m in (sequential_models, concurrent_models)
        )
    )


def test_features_are_stored_in_separate_columns(readings, tmp_path):
    training = write_training_set(readings, tmp_path)
    file_schema = pq.read_schema(next(tmp_path.rglob("part-*.parquet")))
    assert [str(dtype) for dtype in file_schema.types].count("float") == len(
        training.features
    )
    expected = readings.select("row_id", boosting.sanitize_features(training.features))
    assert rows(training.rows, "row_id", "features") == rows(expected)


def test_low_cardinality_feature_is_dictionary_encoded(readings, tmp_path):
    write_training_set(readings, tmp_path)
    file_metadata = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    largest_file = max(file_metadata, key=lambda metadata: metadata.num_rows)
    column_index = largest_file.schema.names.index("feature_device_type")
    assert largest_file.row_group(0).column(column_index).has_dictionary_page


def test_sanitize_features_zeroes_float_overflow_without_slow_modulo(spark):
    df = spark.sql(
        "SELECT 3.4028235677973362E38D a, 3.4028235677973366E38D b, -1e39D c"
    )
    features = boosting.sanitize_features(df.columns)
    assert rows(df.select(features)) == [([float(2**128 - 2**104), 0, 0],)]
    assert "%" not in str(features)


def test_shared_training_rows_are_cached_in_serialized_form(readings, tmp_path):
    levels = []
    segment_variants = [(19, segments.Variant("only", STUMP_SETTINGS))]
    training = write_training_set(readings, tmp_path)
    segments.fit_variants(
        training, segment_variants, lambda fit: levels.append(fit.rows.storageLevel)
    )
    assert [(level.useMemory, level.deserialized) for level in levels] == [
        (True, False)
    ]
