"""Job configuration: forecast horizon and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Literal


@dataclass(frozen=True)
class Horizon:
    """The UTC calendar months covered by a forecast, within a single year."""

    year: int = 2025
    months: tuple[int, ...] = (5, 6, 7, 8, 9, 10)

    def __post_init__(self) -> None:
        unique_months = set(self.months)
        if (
            not unique_months
            or len(unique_months) < len(self.months)
            or unique_months - set(range(1, 13))
        ):
            raise ValueError(
                f"months must be distinct numbers from 1 to 12, not {self.months}"
            )

    @property
    def start(self) -> datetime:
        """The start of the first month (inclusive)."""
        return datetime(self.year, min(self.months), 1, tzinfo=timezone.utc)

    @property
    def end(self) -> datetime:
        """The end of the last month (exclusive)."""
        year_offset, month = divmod(max(self.months), 12)
        return datetime(self.year + year_offset, month + 1, 1, tzinfo=timezone.utc)

    @property
    def holdout(self) -> Horizon:
        """The first two months, whose labels arrive in time to validate a forecast."""
        return Horizon(self.year, tuple(sorted(self.months)[:2]))


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a boosted-tree model."""

    trees: int
    rate: float
    leaves: int
    depth: int = 10
    min_leaf_rows: int = 50
    feature_share: float = 0.7
    loss: Literal["squared", "absolute"] = "squared"
    bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.min_leaf_rows) < 1
            or min(self.leaves, self.bins) < 2
        ):
            raise ValueError(f"a model needs at least one tree with one split: {self}")
        if not (0 < self.rate <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(f"rate and feature_share must lie in (0, 1]: {self}")
        if self.loss not in ("squared", "absolute"):
            raise ValueError(f"loss must be 'squared' or 'absolute', not {self.loss!r}")

    @property
    def levels(self) -> int:
        """Depth of a full tree with about ``leaves`` leaves; MLlib limits depth, not leaves."""
        return min(self.depth, (self.leaves + 1).bit_length() - 1)

    def quick(self, trees: int = 4) -> TreeSettings:
        """Return settings for a smaller model that trains in seconds, for previews and checks."""
        return replace(
            self, trees=trees, rate=0.3, leaves=31, min_leaf_rows=10, bins=32
        )


@dataclass(frozen=True)
class SeriesSettings:
    """Priors and minimum training history for the per-device time series model."""

    changepoint_prior: float = 0.1
    seasonality_prior: float = 10.0
    regressor_prior: float = 10.0
    changepoints: int = 25
    changepoint_range: float = 0.8
    min_days: int = 14


HORIZON = Horizon()
SERIES_MODEL = SeriesSettings()

# Production hyperparameters for the three tree-based forecasts.
MONTHLY_TREE_SETTINGS = TreeSettings(
    trees=500, rate=0.05, leaves=63, min_leaf_rows=20, feature_share=0.8
)
TYPE_TREE_SETTINGS = TreeSettings(trees=2000, rate=0.02, leaves=127)
ENSEMBLE_TREE_SETTINGS = TreeSettings(
    trees=3000, rate=0.015, leaves=255, loss="absolute"
)
ENSEMBLE_SEEDS = (42, 123, 777)
