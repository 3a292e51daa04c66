"""Seeded random hyperparameter search, scored by cross-validated macro F1."""

from __future__ import annotations

import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.functions.arrays import shares
from cohortwise.functions.columns import constant
from cohortwise.learning.classifiers import (
    LearnerSettings,
    get_learner_class,
    build_settings,
)
from cohortwise.learning.settings import CLASS_WEIGHT_MODES, EXTRA_TREES, RANDOM_FOREST
from cohortwise.learning.training_set import TrainingSet
from cohortwise.operators import evaluation

ParamGrid = Mapping[str, Sequence]

DEFAULT_NUM_DRAWS = 3

# Default search space. The two forest families differ only in the number of trees.
_TREE_PARAM_GRID = {
    "max_depth": (None, 12, 20, 30),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
    "max_features": ("sqrt", "log2", "0.5", "0.7"),
    "class_weight": CLASS_WEIGHT_MODES,
}
FOREST_GRIDS = {
    RANDOM_FOREST: {"trees": (300, 500, 800), **_TREE_PARAM_GRID},
    EXTRA_TREES: {"trees": (400, 600, 900), **_TREE_PARAM_GRID},
}

# Ordered from simple to complex to measure the benefit of added complexity. Tune the last parameter of each grid.
CANDIDATE_GRIDS = {
    "logistic": {
        "classifier": "LogisticRegression",
        "family": ["multinomial"],
        "regParam": [0.001, 0.01, 0.1],
    },
    "tree": {
        "classifier": "DecisionTreeClassifier",
        "maxBins": [128],
        "maxDepth": [4, 8, 12],
    },
    "forest": {"classifier": EXTRA_TREES, "max_depth": [None], "trees": [400]},
}

_SCORE_DECIMALS = 12


@dataclass(frozen=True)
class SearchResult:
    """Search results for one model family: sampled settings, their mean macro F1 across folds, and elapsed time."""

    candidates: list[LearnerSettings]
    scores: list[float]
    seconds: float

    @property
    def best(self) -> LearnerSettings:
        """The highest-scoring candidate. Ties go to the candidate sampled first."""
        return self.candidates[self.scores.index(max(self.scores))]


def sample_settings(
    family: str,
    param_grid: ParamGrid,
    num_draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> list[LearnerSettings]:
    """Sample up to ``num_draws`` parameter combinations from a grid without replacement.

    The grid maps each parameter to its candidate values. An optional ``classifier`` key overrides ``family``.
    """
    param_grid = dict(param_grid)
    family = param_grid.pop("classifier", family)
    combinations = [
        dict(zip(param_grid, values)) for values in product(*param_grid.values())
    ]
    sampled = random.Random(seed).sample(
        combinations, min(num_draws, len(combinations))
    )
    return [build_settings(family, params, seed) for params in sampled]


def run_random_search(
    training_set: TrainingSet,
    family: str,
    param_grid: ParamGrid,
    num_draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> SearchResult:
    """Cross-validate a family's sampled settings on the same folds and evaluate them in a single Spark query."""
    start_time = time.perf_counter()
    candidates = sample_settings(family, param_grid, num_draws, seed)
    classes = constant(list(training_set.classes), "array<string>")
    prediction_dfs = [
        get_learner_class(settings)
        .cross_validate(training_set, settings)
        .select(
            F.struct(F.lit(draw).alias("draw"), "fold").alias("model_name"),
            classes[F.col("label")].alias("actual"),
            F.map_from_arrays(classes, shares(F.col("votes"))).alias("scores"),
        )
        for draw, settings in enumerate(candidates)
    ]
    evaluated_df = evaluation.evaluate_predictions(
        reduce(DataFrame.union, prediction_dfs)
    )
    fold_scores = (
        evaluation.compute_model_metrics(evaluated_df)
        .select("model_name.draw", "macro_f1")
        .collect()
    )
    scores = [
        round(
            fmean(f1 for draw_id, f1 in fold_scores if draw_id == draw), _SCORE_DECIMALS
        )
        for draw in range(len(candidates))
    ]
    return SearchResult(candidates, scores, time.perf_counter() - start_time)
