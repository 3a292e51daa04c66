"""Feature selection by variance threshold and forest feature importance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame

from cohortwise.learning.forest import Forest
from cohortwise.learning.settings import EXTRA_TREES, ForestSettings
from cohortwise.learning.training_set import TrainingSet
from cohortwise.operators.features import (
    VARIANCE_THRESHOLD,
    select_features,
    compute_variance_mask,
)

REPORT_SCHEMA = "feature string, variance double, kept boolean, importance double, selected_rank int"

_IMPORTANCE_DECIMALS = 13


@dataclass(frozen=True)
class FeatureSelectionConfig:
    """Variance threshold, settings of the forest that computes importances, and bounds on the feature count."""

    variance_threshold: float = VARIANCE_THRESHOLD
    forest: ForestSettings = ForestSettings(EXTRA_TREES, trees=300, max_depth=None)
    min_features: int = 40
    max_features: int = 120


def rank_features(
    train_df: DataFrame,
    feature_names: Sequence[str],
    classes: Sequence[str],
    config: FeatureSelectionConfig,
    model_dir: str,
) -> list[dict]:
    """Return one ``REPORT_SCHEMA`` record per feature. The importance forest is saved to ``model_dir``."""
    variance_mask = {
        row["feature"]: row
        for row in compute_variance_mask(
            train_df, feature_names, config.variance_threshold
        ).collect()
    }
    kept_indices = [
        index
        for index, name in enumerate(feature_names)
        if name in variance_mask and variance_mask[name]["kept"]
    ]
    if not kept_indices:
        raise ValueError(
            f"No feature has a variance above {config.variance_threshold} in the training rows."
        )
    training_set = TrainingSet.of(
        select_features(train_df, kept_indices),
        classes,
        len(kept_indices),
        config.forest.seed,
    )
    indexed_importances = zip(
        kept_indices, Forest.grow(training_set, config.forest, model_dir).importances()
    )
    importances = {
        feature_names[index]: round(importance, _IMPORTANCE_DECIMALS)
        for index, importance in indexed_importances
    }
    ranks = {
        name: rank for rank, name in enumerate(select(importances, config), start=1)
    }
    return [
        {
            "feature": name,
            "variance": variance_mask[name]["variance"],
            "kept": variance_mask[name]["kept"],
            "importance": importances.get(name),
            "selected_rank": ranks.get(name),
        }
        for name in feature_names
    ]


def select(
    importances: Mapping[str, float], config: FeatureSelectionConfig
) -> list[str]:
    """Return up to ``max_features`` features with at least mean importance, most important first.

    Fall back to the full ranking if fewer than ``min_features`` qualify.
    """
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    mean_importance = fmean(importances.values())
    important = [name for name in ranked if importances[name] >= mean_importance]
    return (important if len(important) >= config.min_features else ranked)[
        : config.max_features
    ]
