"""Tests that a large JSON array or CSV file yields the same records and positions at any input split size."""

from __future__ import annotations

import bz2
import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F
from cohortwise.session import session_settings
from cohortwise.sources.records import read_json_arrays, read_parquet, read_records
from cohortwise.sources.sheets import read_numbered_sheet, read_sheet
from tests.support import task_metrics, collect_tuples

SCHEMA = "id bigint, text string, inner array<struct<text: string>>"
SYNTAX_FRAGMENTS = (
    *'"""\\\\{}[],,\n\n\r a#é\U0001f4d8',
    "\r\n",
    '"},{"id": 0}',
    '","',
    "nan",
)


def split_size_settings(spark, split_bytes, rows_per_batch=10_000):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "6",
    }
    return session_settings(
        spark,
        split_conf
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)},
    )


def make_adversarial_texts(count, seed=0):
    """Generate random strings that resemble JSON and CSV syntax. A few are much longer than an input split."""
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices(SYNTAX_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5, 8] * 9 + [400]))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("indent", "split", "batch"),
    [(2, 10**8, 1000), (2, 37, 1000), (None, 1000, 3), (0, 7, 1)],
)
def test_json_array_records_are_independent_of_split_size(
    spark, tmp_path, indent, split, batch
):
    texts = make_adversarial_texts(150)
    records = [
        {"text": text, "id": key, "inner": [{"text": text}] * (key % 3)}
        for key, text in enumerate(texts)
    ]
    content = json.dumps([*records, {}], indent=indent, ensure_ascii=indent is None)
    (tmp_path / "an array.json").write_text(
        " " * 50 + content + "\n" * 50, "utf-8-sig", newline=""
    )
    with split_size_settings(spark, split, batch):
        df = read_json_arrays(spark, [str(tmp_path / "an array.json")], SCHEMA)
    expected = [
        (key + 1, key, text, [text] * (key % 3)) for key, text in enumerate(texts)
    ]
    assert collect_tuples(
        df, "position", "record.id", "record.text", "record.inner.text"
    ) == [*expected, (151, *[None] * 3)]


@pytest.mark.parametrize(
    ("line_end", "split", "batch"),
    [("\n", 10**8, 10_000), ("\n", 5, 10_000), ("\r\n", 41, 2), ("\r", 300, 7)],
)
def test_csv_records_are_independent_of_split_size(
    spark, tmp_path, line_end, split, batch
):
    def escape_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if text.startswith('"') or set(text) & set(",\r\n")
            else text
        )

    rows = list(
        zip(
            make_adversarial_texts(200), range(200), make_adversarial_texts(200, seed=1)
        )
    )
    lines = [
        f"{escape_field(first)},{key},{escape_field(last)}{line_end * (key % 9 == 0)}"
        for first, key, last in rows
    ]
    content = line_end.join(["", '"the\nfirst", id ,last', *lines])
    assert [
        (a, int(b), c)
        for a, b, c in list(filter(None, csv.reader(io.StringIO(content, newline=""))))[
            1:
        ]
    ] == rows
    (tmp_path / "sheet.csv").write_text(content, "utf-8-sig", newline="")
    with split_size_settings(spark, split, batch):
        sheet_df = read_numbered_sheet(spark, str(tmp_path / "sheet.csv"))
    assert sheet_df.columns == ["position", "the\nfirst", "id", "last"]
    assert collect_tuples(sheet_df) == [
        (key + 1, first or None, key, last or None) for first, key, last in rows
    ]


def test_single_file_is_read_in_parallel_with_minimal_shuffle(spark, tmp_path):
    texts = make_adversarial_texts(1000) * 40
    (tmp_path / "big.json").write_text(
        json.dumps([{"id": key, "text": text} for key, text in enumerate(texts)])
    )
    with (tmp_path / "big.csv").open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC).writerows(
            [("id", "text"), *enumerate(texts)]
        )
    with split_size_settings(spark, 50_000), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        dfs = read_records(spark, str(tmp_path / "big.json"), SCHEMA), read_sheet(
            spark, str(tmp_path / "big.csv")
        )
    for df in dfs:
        assert collect_tuples(df, "id", "text") == list(enumerate(texts))
        assert (
            max(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
            < len(texts) / 3
        )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 200
    )


def test_reads_splittable_compressed_file_across_splits(spark, tmp_path):
    texts = make_adversarial_texts(15_000)
    content = json.dumps(
        [{"id": key, "text": text} for key, text in enumerate(texts)], indent=1
    )
    (tmp_path / "big.json.bz2").write_bytes(bz2.compress(content.encode(), 1))
    with split_size_settings(spark, 30_000):
        df = read_json_arrays(spark, [str(tmp_path / "big.json.bz2")], SCHEMA)
    assert collect_tuples(df, "position", "record.text") == list(
        enumerate(texts, start=1)
    )
