"""Read and write wide CSV tables with one row per student and data-dependent columns."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.marks import MARK_COLUMNS, NUMERIC_MARKS
from cohortwise.functions.text import WHITE_SPACE
from cohortwise.session import get_row_limit, session_settings
from cohortwise.sources import files, records, versions
from cohortwise.sources.large_files import read_in_splits
from cohortwise.sources.record_bounds import CsvSyntax

# RFC 4180 quoting, preserving surrounding whitespace and line breaks within cells.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a nullValue that never occurs in the data, Spark reads only unquoted empty cells as null, and "" as empty.
_NULL_SENTINEL = "\0no text\0"

# Part files from the same Spark job share a header, and their names differ only in their sequence numbers.
_PART_FILE_PATTERN = re.compile(r"/part-\d+(-[0-9a-f-]{36})-c\d+")

_TRAILING_NEWLINES_PATTERN = r"(?<![\r\n])[\r\n]++\z"
_MAX_HEADER_CHARS = 2**26


def write_sheet(sheet: DataFrame, path: str) -> int:
    """Publish a CSV table with a header and nulls as empty cells, and return its row count."""

    def write_csv(writer: DataFrameWriter, version_dir: str) -> None:
        writer.options(**_CSV_OPTIONS, maxColumns=len(sheet.columns) + 1).csv(
            version_dir, header=True, lineSep="\n"
        )

    # Course codes that differ only in case are different courses, so their columns must stay distinct.
    has_case_collisions = len({name.lower() for name in sheet.columns}) < len(
        sheet.columns
    )
    with session_settings(
        sheet.sparkSession,
        {"spark.sql.caseSensitive": "true"} if has_case_collisions else {},
    ):
        return records.publish_version(sheet, path, write_csv)["rows"]


def read_sheet(
    spark: SparkSession, candidate_paths: str | Sequence[str], *, spread: bool = False
) -> DataFrame:
    """Read the first candidate path that exists, as CSV or Parquet.

    For CSV, ``id`` is read as bigint and all other columns as strings. Header names are stripped of whitespace,
    unless that would make two of them collide. Each CSV file is parsed with its own header, and its missing
    columns are null. Large files are split across tasks, except for Spark part files.
    """
    path = versions.resolve(
        spark,
        *([candidate_paths] if isinstance(candidate_paths, str) else candidate_paths),
    )
    if is_parquet := records.is_parquet(spark, path):
        sheet = spark.read.parquet(path, mergeSchema=True)
        sheet = sheet.toDF(*_strip_header_names(sheet.columns))
    else:
        sheet = _read_csv(spark, path, _raw_column_type, _strip_header_names)
    if "id" not in sheet.columns:
        raise ValueError(f"The table at {path} has no id column.")
    return (
        records.repartition_input(
            sheet, path, splittable=is_parquet or not sheet.inputFiles()
        )
        if spread
        else sheet
    )


def read_numbered_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file like ``read_sheet``, adding a 1-based row ``position`` and reading all empty cells as null."""
    header = _strip_header_names(_read_header(spark, path))
    if "id" not in header or "position" in header:
        raise ValueError(
            f"The table at {path} needs an id column, and none named position."
        )
    fields = [f"c{index} {_raw_column_type(name)}" for index, name in enumerate(header)]
    return (
        _read_csv_in_splits(spark, [path], fields, null_text="")
        .select("position", "record.*")
        .toDF("position", *header)
    )


def read_typed_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned CSV table, keeping its header unchanged and inferring column types from the names."""
    return _read_csv(spark, versions.resolve(spark, path), _infer_column_type, list)


def rename_columns_by_position(sheet: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns to ``c0``, ``c1``, ... and return the result with a mapping from old to new names.

    Header names come from course codes, which may contain any character or differ only in case.
    """
    positional_names = [f"c{position}" for position in range(len(sheet.columns))]
    return sheet.toDF(*positional_names), dict(zip(sheet.columns, positional_names))


def _raw_column_type(name: str) -> str:
    return "bigint" if name.strip(WHITE_SPACE) == "id" else "string"


def _infer_column_type(name: str) -> str:
    return (
        "double"
        if name.rpartition("_")[2].lower() in (*NUMERIC_MARKS, "gpa")
        else _raw_column_type(name)
    )


def _strip_header_names(header: Sequence[str]) -> list[str]:
    stripped_names = [name.strip(WHITE_SPACE) for name in header]
    name_counts = Counter(stripped_names)
    return [
        stripped if name_counts[stripped] == 1 else name
        for stripped, name in zip(stripped_names, header)
    ]


def _read_csv(
    spark: SparkSession,
    path: str,
    get_column_type: Callable[[str], str],
    normalize_header: Callable[[Sequence[str]], list[str]],
) -> DataFrame:
    paths_by_job: dict[str, list[str]] = {}
    for file_path in records.list_data_files(spark, path):
        paths_by_job.setdefault(
            _PART_FILE_PATTERN.sub(r"/part\1", file_path), []
        ).append(file_path)
    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for file_paths in paths_by_job.values():
        if header := tuple(normalize_header(_read_header(spark, file_paths[0]))):
            if "id" not in _strip_header_names(header):
                raise ValueError(f"The table at {file_paths[0]} has no id column.")
            paths_by_header.setdefault(header, []).extend(file_paths)
    if not paths_by_header:
        raise ValueError(f"The table at {path} has no header.")

    # Key each column by (name, occurrence number), since a header may contain duplicate names.
    column_positions: dict[tuple[str, int], int] = {}
    dfs = []
    for header, file_paths in paths_by_header.items():
        occurrences, fields = Counter(), []
        for file_path in header:
            occurrences[file_path] += 1
            fields.append(
                f"c{column_positions.setdefault((file_path, occurrences[file_path]), len(column_positions))} {get_column_type(file_path)}"
            )
        export_paths = [
            file_path for file_path in file_paths if not records.is_part_file(file_path)
        ]
        if export_paths:
            dfs.append(
                _read_csv_in_splits(spark, export_paths, fields, _NULL_SENTINEL).select(
                    "record.*"
                )
            )
        if part_paths := sorted({*file_paths} - {*export_paths}):
            source = part_paths if export_paths or len(paths_by_header) > 1 else path
            reader = spark.read.options(
                **_build_read_options(spark, _NULL_SENTINEL), multiLine=True
            )
            dfs.append(reader.csv(source, ", ".join(fields), header=True))
    sheet = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return sheet.toDF(*(name for name, _ in column_positions))


def _read_csv_in_splits(
    spark: SparkSession, paths: Sequence[str], fields: Sequence[str], null_text: str
) -> DataFrame:
    def parse_record(text: Column) -> Column:
        return F.from_csv(
            F.regexp_replace(text, _TRAILING_NEWLINES_PATTERN, ""),
            ", ".join(fields),
            _build_read_options(spark, null_text),
        )

    paths_by_line_ending: dict[str, list[str]] = {}
    for path in paths:
        first_line_break = re.search(
            r"\r*\n|\r", "".join(_read_csv_prefix(spark, path).split('"')[::2]) + "\n"
        )
        paths_by_line_ending.setdefault(first_line_break[0][-1], []).append(path)
    dfs = (
        read_in_splits(spark, file_paths, CsvSyntax(line_ending), parse_record)
        for line_ending, file_paths in paths_by_line_ending.items()
    )
    return reduce(DataFrame.union, dfs)


def _build_read_options(spark: SparkSession, null_text: str) -> dict[str, str]:
    max_columns = (len(MARK_COLUMNS) + 1) * get_row_limit(spark, "courses")
    options = {**_CSV_OPTIONS, "nullValue": null_text, "maxColumns": max_columns}
    return {name: str(value) for name, value in options.items()}


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return next(
        filter(
            None, csv.reader(io.StringIO(_read_csv_prefix(spark, path), newline=""))
        ),
        [],
    )


def _read_csv_prefix(spark: SparkSession, path: str) -> str:
    """Read enough of the start of a CSV file to include its complete header."""

    def has_complete_line(prefix: str) -> bool:
        if len(prefix) > _MAX_HEADER_CHARS:
            raise ValueError(
                f"{path} is invalid: its header, or a quote in it, is never closed."
            )
        return any(
            "\n" in unquoted or "\r" in unquoted
            for unquoted in prefix.strip().split('"')[::2]
        )

    return files.read_prefix(spark, path, has_complete_line)
