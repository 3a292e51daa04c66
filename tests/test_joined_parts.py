"""Tests for concatenating optionally compressed part files into a single file."""

from __future__ import annotations

import pytest

from cohortwise.sources import files
from cohortwise.sources.records import list_data_files


@pytest.mark.parametrize("codec", ["none", "lz4", "gzip"])
def test_concatenates_part_files_as_plain_text_when_first_is_empty(
    spark, tmp_path, codec
):
    lines_df = spark.range(0, 6, 1, 3).filter("id >= 2").selectExpr("concat(',', id)")
    lines_df.write.text(f"{tmp_path}/parts", compression=codec)
    files.concatenate(
        spark,
        f"{tmp_path}/all.json",
        list_data_files(spark, f"{tmp_path}/parts"),
        b"[",
        b"]",
        skip=1,
    )
    assert (tmp_path / "all.json").read_text() == "[2\n,3\n,4\n,5\n]"
