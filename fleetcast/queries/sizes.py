"""Model size presets for queries that fit tree models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from fleetcast.plans.type_models import (
    ENSEMBLE_CONFIG,
    TYPE_MODEL_CONFIG,
    ForecastConfig,
)
from fleetcast.plans.validation import SearchSpace
from fleetcast.settings import (
    ENSEMBLE_TREE_SETTINGS,
    MONTHLY_TREE_SETTINGS,
    TYPE_TREE_SETTINGS,
    TreeSettings,
)


@dataclass(frozen=True)
class ModelSizes:
    """Settings for each kind of model, with production defaults."""

    monthly: TreeSettings = MONTHLY_TREE_SETTINGS
    type_model: ForecastConfig = TYPE_MODEL_CONFIG
    ensemble: ForecastConfig = ENSEMBLE_CONFIG
    growing: TreeSettings = TYPE_TREE_SETTINGS
    """Per-type model settings for the boosting error curve and staged training."""
    monthly_holdout: TreeSettings = MONTHLY_TREE_SETTINGS
    search: SearchSpace = SearchSpace()

    def with_trees(self, num_trees: int) -> ModelSizes:
        """Return a copy with ``num_trees`` per model; the search also tries 1/2 and 1/4 as many."""

        def resize(settings: TreeSettings) -> TreeSettings:
            return replace(settings, trees=num_trees)

        return ModelSizes(
            resize(self.monthly),
            self.type_model.with_trees(resize(self.type_model.trees)),
            self.ensemble.with_trees(resize(self.ensemble.trees)),
            resize(self.growing),
            resize(self.monthly_holdout),
            replace(
                self.search,
                trees=sorted({max(num_trees // divisor, 1) for divisor in (4, 2, 1)}),
            ),
        )


FULL_SIZE = ModelSizes()
PREVIEW = ModelSizes(
    monthly=replace(MONTHLY_TREE_SETTINGS.quick(trees=10), leaves=15),
    type_model=TYPE_MODEL_CONFIG.with_trees(TYPE_TREE_SETTINGS.quick()),
    ensemble=ENSEMBLE_CONFIG.with_trees(ENSEMBLE_TREE_SETTINGS.quick()),
    growing=TYPE_TREE_SETTINGS.quick(trees=20),
    search=SearchSpace(trees=(1, 2, 4), rates=(0.1, 0.3), leaves=(7, 31)),
)
