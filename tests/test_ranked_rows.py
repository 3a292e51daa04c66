"""Tests for the compact rank encoding of feature values in tasks that grow whole trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.learning.settings import ForestSettings
from cohortwise.learning.splitting import Splitter
from cohortwise.learning.training_set import ranked, batch_to_arrays
from tests.test_bands import assert_same_trees, compute_bin_edges, marks
from tests.test_forest import FAMILIES


@pytest.mark.parametrize("family", FAMILIES)
def test_rank_encoding_halves_memory_and_produces_identical_trees(family):
    values, labels = marks(1500, 14, 3)
    values[::2] *= -0.5
    keys = {"id": np.arange(1500), "label": labels, "fold": np.full(1500, -1)}
    batches = pa.table(
        {**keys, "features": pa.array(values.tolist(), pa.list_(pa.float32()))}
    ).to_batches(400)
    table, distinct_values = ranked(iter(batches), 14)
    *key_arrays, ranks = batch_to_arrays(table, 14)
    assert ranks.nbytes <= values.nbytes / 2 and np.array_equal(
        distinct_values[ranks], values
    )

    settings = ForestSettings(family, 3, max_depth=None)
    splitter = Splitter(
        settings,
        14,
        3,
        compute_bin_edges(values, settings.bins) if settings.bagged else None,
    )
    [(_, expected)] = splitter.grow(
        splitter.block(*keys.values(), values), np.arange(3)
    )
    [(_, actual)] = splitter.grow(
        splitter.block(*key_arrays, ranks, distinct_values), np.arange(3)
    )
    assert_same_trees(actual.snapshot()[0], expected.snapshot()[0])
