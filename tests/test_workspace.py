"""Test shared storage of intermediate results and early validation of settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetcast import Horizon, TreeSettings, workspace
from fleetcast.session import unless_set
from tests.helpers import parse_utc


def test_checkpoints_and_temp_dirs_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    with workspace.temporary_folder(spark, "test") as temp_dir:
        assert Path(temp_dir).parent == checkpoint_dir
        assert Path(temp_dir).is_dir()
    assert not Path(temp_dir).exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_temporary_settings_preserve_session_values_and_are_unset_on_exit(spark):
    with unless_set(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.fleetcast.example": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.fleetcast.example") == "1"
    assert spark.conf.get("spark.fleetcast.example", None) is None


def test_horizon_can_end_at_year_boundary():
    horizon = Horizon(2025, (12, 10, 11))
    assert (horizon.start, horizon.end) == (
        parse_utc("2025-10-01"),
        parse_utc("2026-01-01"),
    )
    assert horizon.holdout.months == (10, 11)


@pytest.mark.parametrize("months", [(), (5, 5), (13,)])
def test_horizon_rejects_invalid_months(months):
    with pytest.raises(ValueError, match="months"):
        Horizon(2025, months)


@pytest.mark.parametrize(
    ("leaves", "depth", "levels"), [(2, 10, 1), (127, 10, 7), (255, 4, 4)]
)
def test_tree_levels_are_derived_from_leaves_and_capped_by_depth(leaves, depth, levels):
    assert TreeSettings(trees=1, rate=0.1, leaves=leaves, depth=depth).levels == levels
