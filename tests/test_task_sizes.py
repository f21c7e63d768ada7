"""Check that partition sizes for sort tasks stay bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import windows
from fleetcast.plans import preparation
from fleetcast.session import unless_set
from tests.helpers import assert_tables_equal, get_physical_plan
from tests.odd_fleet import make_device_readings, build_hourly_table


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(
        build_hourly_table(make_device_readings(1, 19, "2025-03-01", 240, 1))
    )


def test_window_partitions_scale_with_row_count_without_extra_shuffle(readings):
    features = windows.SHORT_WINDOWS[:2]
    baseline_df, scaled_df = (
        windows.add_chunked_window_features(
            readings,
            features,
            windows.plan_history_chunks(readings, features, row_count),
        )
        for row_count in (240, 10**7)
    )
    assert get_physical_plan(scaled_df).count("Exchange") == 1
    assert scaled_df.rdd.getNumPartitions() == 40
    assert_tables_equal(scaled_df, baseline_df)


@pytest.fixture
def large_source(spark, readings, tmp_path):
    """Yield a source that Spark sizes at 96 MB (4 MB open cost per file), read as on one core."""
    readings.repartition(24).write.parquet(f"{tmp_path}/source")
    with unless_set(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield f"{tmp_path}/source"


def test_split_sorts_large_table_in_small_partitions(spark, large_source, tmp_path):
    stored = preparation.split(
        spark, large_source, f"{tmp_path}/store", f"{tmp_path}/aside"
    )
    assert len(stored.inputFiles()) == 6
    assert stored.count() == 240


def test_merge_sorts_large_batch_in_small_partitions(spark, large_source, tmp_path):
    table = preparation.get_current_readings_table(spark, f"{tmp_path}/table")
    table.merge(
        spark.read.parquet(large_source).withColumn("task", F.spark_partition_id())
    )
    assert table.read().select("task").distinct().count() == 6
    assert table.read().count() == 240
