"""Hyperparameters for random forest and extra trees models."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from cohortwise.domain import SEED

RANDOM_FOREST = "RandomForest"
EXTRA_TREES = "ExtraTrees"
CLASS_WEIGHT_MODES = ("balanced", "balanced_subsample", "none")
SHALLOW_DEPTH = 12


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest of decision trees split by Gini impurity.

    A random forest (Breiman, 2001) fits each tree on a bootstrap sample and searches for the best
    threshold. Extremely randomized trees (Geurts et al., 2006) use all rows and random thresholds.
    ``max_depth`` may be ``None``. ``max_features`` is ``sqrt``, ``log2`` or a fraction such as ``0.5``.
    The threshold search uses ``bins`` bins per feature and is exact for features with at most that many distinct values.

    Trees of depth 12 or less are fitted on all rows. Deeper trees would scale with the table size, so they are fitted on
    a seeded, class-stratified sample of at most ``deep_rows`` rows. Every row is still scored and evaluated.
    """

    family: str = RANDOM_FOREST
    trees: int = 300
    max_depth: int | None = 12
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "sqrt"
    class_weight: str = "balanced"
    seed: int = SEED
    bins: int = 128
    deep_rows: int = 200_000

    def __post_init__(self) -> None:
        if self.family not in (RANDOM_FOREST, EXTRA_TREES):
            raise ValueError(
                f"The family is {RANDOM_FOREST} or {EXTRA_TREES}, not {self.family!r}."
            )
        if self.class_weight not in CLASS_WEIGHT_MODES:
            raise ValueError(
                f"The class weight is one of {', '.join(CLASS_WEIGHT_MODES)}, not {self.class_weight!r}."
            )
        if self.trees < 1 or self.min_leaf < 1:
            raise ValueError(
                "A forest needs at least one tree, and a leaf at least one row."
            )
        if self.bins < 2 or self.deep_rows < 1:
            raise ValueError(
                "A forest needs at least two bins, and at least one row for deep trees."
            )
        if (
            self.max_features not in ("sqrt", "log2")
            and not 0 < float(self.max_features) <= 1
        ):
            raise ValueError(
                f"A share of the features lies between 0 and 1, not at {self.max_features}."
            )

    @property
    def bagged(self) -> bool:
        """Whether trees use bootstrap sampling and search for the best threshold."""
        return self.family == RANDOM_FOREST

    @property
    def deep(self) -> bool:
        """Whether the number of training rows is capped at ``deep_rows``."""
        return self.max_depth is None or self.max_depth > SHALLOW_DEPTH

    def features_per_node(self, num_features: int) -> int:
        """Return the number of candidate features to sample at each node."""
        strategies = {"sqrt": math.sqrt, "log2": math.log2}
        count = (
            strategies[self.max_features](num_features)
            if self.max_features in strategies
            else float(self.max_features) * num_features
        )
        return max(1, int(count))

    def parameters(self) -> dict:
        """Return the tunable hyperparameters."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in ("family", "seed")
        }
