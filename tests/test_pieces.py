"""Check that chunking and salting redistribute skewed groups without changing results."""

import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcast.operators.joins import join_lookup
from fleetcast.operators.pieces import CHUNK_COL, ChunkPlan, add_row_numbers
from fleetcast.operators.quantiles import exact_quantiles
from fleetcast.session import unless_set
from tests.helpers import get_physical_plan, rows, to_pandas

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with the same timestamp, a third of them for device 0."""
    return spark.range(30_000).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 0, nullif(1 + id % 1000, 1)) AS device_id",
        "timestamp_seconds(0) AS timedate",
    )


def test_hot_key_is_chunked_despite_identical_timestamps(skewed):
    chunk_plan = ChunkPlan.plan(
        skewed, "device_id", ["timedate", "row_id"], context_rows=100
    )
    sizes = to_pandas(chunk_plan.assign(skewed).groupBy("device_id", CHUNK_COL).count())
    hot_key_sizes = sizes[sizes.device_id == 0]["count"]
    assert hot_key_sizes.sum() == 10_000
    assert hot_key_sizes.max() < 1_000
    assert hot_key_sizes.iloc[:-1].min() >= 100
    assert not sizes[sizes.device_id != 0].device_id.duplicated().any()


def test_row_numbers_are_consecutive_across_chunks(skewed):
    by_device = add_row_numbers(skewed, "device_id", ["timedate", "row_id"], "place")
    assert by_device.where("device_id = 0 AND place = row_id / 3 + 1").count() == 10_000
    ungrouped = add_row_numbers(skewed, None, ["row_id"], "place")
    assert ungrouped.where("place = row_id + 1").count() == 30_000


def test_large_lookup_uses_salted_join_without_dropping_or_duplicating_rows(
    spark, skewed
):
    lookup = spark.range(500).selectExpr("id AS device_id", "id + 1 AS successor")
    joined = join_lookup(skewed, lookup)
    assert re.search(
        r"SortMergeJoin \[device_id#\w+, _salt#", get_physical_plan(joined)
    )
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = to_pandas(
            joined.select("*", F.spark_partition_id().alias("task"))
        ).task
    assert partition_ids.value_counts().max() < 6_000
    assert (
        joined.where("successor <=> if(device_id < 500, device_id + 1, null)").count()
        == 30_000
    )
    assert joined.count() == 30_000


def test_chunking_supports_string_keys(skewed):
    string_keyed = skewed.withColumn(
        "device_id", F.concat(F.lit('pompa "ż"'), "device_id")
    )
    numbered = add_row_numbers(string_keyed, "device_id", ["row_id"], "place")
    assert ChunkPlan.plan(string_keyed, "device_id", ["row_id"]).cuts
    assert rows(numbered.agg(F.max("place"))) == [(10_000,)]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(size=st.integers(1, 2_000), distinct=st.integers(1, 500), share=st.floats(0, 1))
def test_weighted_quantiles_match_numpy_on_repeated_values(
    spark, size, distinct, share
):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(3, size, p=[0.9, 0.09, 0.01]),
            "x": rng.integers(-distinct, distinct, size) / 7,
            "times": rng.integers(1, 5, size),
        }
    )
    actual = exact_quantiles(
        spark.createDataFrame(pdf), "x", {"q": share}, "key", "times"
    )
    expected = {
        key: np.quantile(np.repeat(g.x, g.times), share)
        for key, g in pdf.groupby("key")
    }
    assert dict(rows(actual)) == pytest.approx(expected)


def test_global_quantiles_span_all_chunks(skewed):
    actual = exact_quantiles(
        skewed, "row_id", {"min": 0, "median": 0.5, "p90": 0.9, "max": 1}
    )
    assert rows(actual) == [pytest.approx((0, 14_999.5, 26_999.1, 29_999))]


def test_quantiles_interpolate(spark):
    errors = spark.createDataFrame(
        [(1.0,), (2.0,), (None,), (3.0,), (10.0,)], "x double"
    )
    actual = exact_quantiles(errors, "x", {"median": 0.5, "p90": 0.9})
    assert rows(actual) == [pytest.approx((2.5, 7.9))]
