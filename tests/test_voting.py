"""Tests for the fixed overhead of ensemble voting."""

from __future__ import annotations

from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

from cohortwise.learning.trees import Trees, TreeTraversal
from cohortwise.learning.voting import VoteLayout


def test_tree_traversal_is_initialized_once_for_all_buffered_batches(monkeypatch):
    stump = Trees(
        np.int32([0]),
        np.int32([0]),
        np.float32([0.5]),
        np.int32([[-1, -2]]),
        np.eye(2, dtype=np.float32),
    )
    mock_df = MagicMock()
    mock_tree_groups = MagicMock(rows_at_once=100)
    mock_tree_groups.__iter__.return_value = [(stump, np.zeros(1, int))]
    init_calls = []
    original_init = TreeTraversal.__init__
    monkeypatch.setattr(
        TreeTraversal,
        "__init__",
        lambda self, trees: init_calls.append(original_init(self, trees)),
    )

    VoteLayout(members=1, classes=2).cast(mock_df, mock_tree_groups)
    vote_fn, _ = mock_df.mapInArrow.call_args.args
    output_batches = list(
        vote_fn(iter([pa.record_batch({"features": [[0.0], [1.0]]})] * 5))
    )
    assert [batch["votes"].to_pylist() for batch in output_batches] == [
        [[1, 0], [0, 1]]
    ] * 5
    assert len(init_calls) == 1
