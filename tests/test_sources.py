"""Tests for file formats, versioned outputs, keyed tables and the database sink."""

from __future__ import annotations

import gzip
import json
import uuid
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.sources import files, schemas, versions
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    write_json,
    write_parquet,
)
from cohortwise.sources.sheets import read_sheet, read_typed_sheet, write_sheet
from tests.support import table, collect_tuples


def test_output_is_overwritten_only_by_completed_writes(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert write_parquet(spark.range(3), path) == {"rows": 3}
    with pytest.raises(InterruptedError), versions.publishing(
        spark, path
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise InterruptedError
    assert read_parquet(spark, path).count() == 3
    write_parquet(read_parquet(spark, path).filter("id > 0"), path)
    assert collect_tuples(read_parquet(spark, path)) == [(1,), (2,)]


def test_reading_uncommitted_output_raises_file_not_found(spark, tmp_path):
    with pytest.raises(InterruptedError), versions.publishing(
        spark, str(tmp_path)
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path))


def test_json_has_explicit_nulls_camel_case_keys_and_unescaped_utf8(spark, tmp_path):
    write_json(
        table(spark, schemas.CATALOG, {"code": "CS1", "arabicname": "مقرر"}),
        str(tmp_path),
        schemas.CATALOG,
    )
    json_text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.glob("*/part-*.json")
    )
    assert '"arabicName":"مقرر"' in json_text
    assert json.loads(json_text)["creditHours"] is None


def test_json_arrays_and_json_lines_can_be_mixed(spark, tmp_path):
    input_dir = tmp_path / "a folder"
    input_dir.mkdir()
    (input_dir / "a.json").write_text(
        json.dumps([{"code": "A", "creditHours": 3}, {"code": "B"}], indent=2)
    )
    (input_dir / "b.jsonl").write_text('{"code": "C"}\n{"code": "D"}\n')
    (input_dir / "c.json.gz").write_bytes(gzip.compress(b'[\n{"code": "E"}\n]'))
    courses = collect_tuples(
        read_records(spark, str(input_dir), schemas.CATALOG), "code", "credithours"
    )
    assert courses == [("A", 3), ("B", None), ("C", None), ("D", None), ("E", None)]


@pytest.mark.parametrize(
    "content",
    ['{"version": 1, "courses": []}', '{\n  "code": "A"\n}', "7", "not json", ""],
)
def test_json_document_with_non_array_root_is_rejected(spark, tmp_path, content):
    (tmp_path / "catalog.json").write_text(content)
    with pytest.raises(ValueError, match="not a JSON array"):
        read_records(spark, str(tmp_path / "catalog.json"), schemas.CATALOG)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    chars = ("a", " ", '"', ",", "\\", "\n", "\r", "#", "\t", "\0", "\U0001f4d8")
    values = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(chars, repeat=length)
    ] + ["x" * 2**20, "", None]
    rows = [{"id": i, "first": value, "last": value} for i, value in enumerate(values)]
    df = table(spark, "first string, id bigint, last string", *rows)
    assert write_sheet(df, str(tmp_path)) == len(values)
    assert collect_tuples(
        read_sheet(spark, str(tmp_path)), "id", "first", "last"
    ) == collect_tuples(df, "id", "first", "last")


def test_spreadsheet_export_is_read_from_first_existing_path(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        ' id , gpa ,notes\r\n1,2.5,"two\nlines"\r\n2,,x\r\n', "utf-8-sig", newline=""
    )
    (tmp_path / "c.csv").write_text("id\n3\n")
    df = read_sheet(spark, [str(tmp_path / f"{name}.csv") for name in "abc"])
    assert df.dtypes == [("id", "bigint"), ("gpa", "string"), ("notes", "string")]
    assert collect_tuples(df) == [(1, "2.5", "two\nlines"), (2, None, "x")]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,gpa,program\n1,3.5,AI\n")
    (tmp_path / "b.csv").write_text('"new\ncolumn", id,program,gpa \n80,2,CS,2.5\n')
    (tmp_path / "c.csv").write_text("")
    df = read_sheet(spark, str(tmp_path))
    assert df.columns == ["id", "gpa", "program", "new\ncolumn"]
    assert collect_tuples(df) == [(1, "3.5", "AI", None), (2, "2.5", "CS", "80")]
    (tmp_path / "d.csv").write_text("student,gpa\n3,1.0\n")
    with pytest.raises(ValueError, match="d.csv has no id column"):
        read_sheet(spark, str(tmp_path))


def test_single_large_csv_file_is_partitioned_across_all_cores(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "id,notes\n" + "".join(f"{i},{'x' * 10**5}\n" for i in range(400))
    )
    df = read_sheet(spark, str(tmp_path / "table.csv"), spread=True)
    *split_counts, boundary_count = (
        count for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    )
    assert (
        len(split_counts) == boundary_count == spark.sparkContext.defaultParallelism
        and max(split_counts) < 120
    )


def test_read_bytes_reads_all_chunks(spark, tmp_path):
    content = bytes(range(256)) * 20_000
    (tmp_path / "large.gz").write_bytes(gzip.compress(content))
    assert files.read_bytes(spark, str(tmp_path / "large.gz")) == content


def test_file_not_found_error_lists_all_candidate_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="a.csv or .*b.csv"):
        read_sheet(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])


def test_column_names_may_differ_only_in_case_or_whitespace(spark, tmp_path):
    header = ["id", "CS1_points", "cs1_points", " CS1_points", "a.`b_grade"]
    write_sheet(
        spark.createDataFrame([(1, 1.5, 2.5, 3.5, "4")]).toDF(*header), str(tmp_path)
    )
    df = read_typed_sheet(spark, str(tmp_path))
    assert (df.columns, collect_tuples(df)) == (header, [(1, 1.5, 2.5, 3.5, "4")])
    assert read_sheet(spark, str(tmp_path)).columns == header
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_keyed_table_upserts_compacts_and_skips_replayed_batches(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: get_latest_per_key(df, ["key"], ["version"]),
        max_parts=3,
    )
    expected = {}
    for batch_id, (key, version) in enumerate(
        [("a", 5), ("b", 1), ("a", 3), ("b", 2), ("c", 1), ("a", 6), ("b", 0)]
    ):
        assert keyed_table.upsert(
            table(spark, "key string, version int", {"key": key, "version": version}),
            ("feed", batch_id),
        )
        expected[key] = max(version, expected.get(key, 0))
        assert collect_tuples(keyed_table.read()) == sorted(expected.items())
        assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) <= 3
    late_df = table(spark, "key string, version int", {"key": "d", "version": 9})
    assert not keyed_table.upsert(late_df, ("feed", 6))
    assert keyed_table.upsert(late_df, ("another feed", 0))
