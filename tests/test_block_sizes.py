"""Test the size of the stored blocks that every distributed training pass reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.test_bands import marks
from tests.test_forest import training_set


def test_stored_blocks_use_less_than_one_byte_per_value(spark):
    blocks_df = training_set(spark, *marks(4000, 7, 3)).blocks(4)
    assert 0 < blocks_df.agg(F.sum(F.length("columns"))).first()[0] < 4000 * 7
