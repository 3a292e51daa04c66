"""Read and write Parquet and JSON tables with a declared schema."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortwise.sources import files, schemas, versions
from cohortwise.sources.bucketed_table import is_bucketed, read_buckets
from cohortwise.sources.large_files import read_in_splits
from cohortwise.sources.record_bounds import JsonArraySyntax

_MAX_SNIFF_CHARS = 2**24
_SMALL_INPUT_BYTES_PER_CORE = 2**23
_BYTES_PER_TASK = 2**27
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the warehouse directory."""
    return f"{data_dir}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the ``table_path`` of each named table."""
    return [table_path(data_dir, name) for name in names]


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a warehouse table. Set ``spread`` for jobs with expensive per-row work; see ``repartition_input``."""
    path = table_path(data_dir, name)
    reader = (
        spark.read.schema(schemas.TABLES[name].lower())
        if name in schemas.TABLES
        else spark.read
    )
    df = reader.parquet(path)
    return repartition_input(df, path) if spread else df


def read_records(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    spread: bool = False,
    order_column: str | None = None,
) -> DataFrame:
    """Read Parquet, JSON Lines or JSON array files, with column names in lowercase.

    Missing fields are null, but files that lack the schema's first field are rejected as belonging to another table.
    For JSON input, ``order_column`` names an extra column that increases monotonically within each file.
    """
    path = versions.resolve(spark, path)
    required_field = schema.split()[0]
    if is_bucketed(spark, path):
        df = read_buckets(spark, path).to(StructType.fromDDL(schema.lower()))
    elif not is_parquet(spark, path):
        df = _read_json(spark, path, schema, order_column)
    elif required_field.lower() in map(str.lower, spark.read.parquet(path).columns):
        df = spark.read.schema(schema.lower()).parquet(path)
    else:
        raise ValueError(f"{path} is invalid: it has no column {required_field}.")
    return repartition_input(df, path) if spread else df


def read_json_arrays(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read JSON array files into one row per element, with its ``file``, 1-based ``position`` and ``record``.

    Large files are split across tasks. A non-array root, a truncated file or an element that doesn't match the
    schema raises an error.
    """

    def parse_record(text: Column) -> Column:
        # Wrap the text in an array so the parser can't stop at the first value and ignore trailing content.
        wrapped = F.concat(F.lit('{"one": ['), text, F.lit("]}"))
        parsed = F.from_json(
            wrapped,
            StructType()
            .add("one", ArrayType(record_schema))
            .add(_CORRUPT_RECORD_COLUMN, "string"),
            _UNLIMITED_STRING_OPTIONS,
        )
        return F.transform(F.array(parsed), extract_record)[0].cast(
            StructType.fromDDL(schema.lower())
        )

    def extract_record(parsed: Column) -> Column:
        error_message = F.format_string(
            "%s is invalid: record %d is not JSON of the expected shape.",
            "file",
            "position",
        )
        return F.coalesce(
            F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), F.get(parsed["one"], 0)),
            F.raise_error(error_message),
        )

    record_schema = StructType.fromDDL(schema)
    for path in paths:
        if not files.read_prefix(spark, path, str.strip).lstrip().startswith("["):
            raise ValueError(f"{path} is invalid: its root is not a JSON array.")
    with _translate_parse_errors():
        return read_in_splits(spark, paths, JsonArraySyntax(), parse_record)


def read_parquet(
    spark: SparkSession, path: str, schema_df: DataFrame | None = None
) -> DataFrame:
    """Read a published Parquet table. Pass the DataFrame that was written as ``schema_df`` to skip schema inference."""
    table_dir = versions.resolve(spark, path)
    reader = spark.read if schema_df is None else spark.read.schema(schema_df.schema)
    return (
        read_buckets(spark, table_dir)
        if is_bucketed(spark, table_dir)
        else reader.parquet(table_dir)
    )


def write_parquet(rows: DataFrame, path: str, **totals: Column) -> dict[str, int]:
    """Publish a Parquet table and return its row count (as ``rows``) and the aggregates in ``totals``."""
    return publish_version(rows, path, DataFrameWriter.parquet, **totals)


def write_json(
    rows: DataFrame, path: str, schema: str, **totals: Column
) -> dict[str, int]:
    """Publish UTF-8 JSON Lines with explicit nulls, using the field names of ``schema``."""

    def write_json_lines(writer: DataFrameWriter, version_dir: str) -> None:
        writer.json(version_dir, ignoreNullFields=False, encoding="UTF-8")

    return publish_version(
        _rename_to_schema(rows, schema), path, write_json_lines, **totals
    )


def publish_version(
    rows: DataFrame,
    path: str,
    write_fn: Callable[[DataFrameWriter, str], None],
    **totals: Column,
) -> dict[str, int]:
    """Write ``rows`` as the next version of ``path``, collecting metrics during the write to avoid a second pass."""
    observation = Observation()
    aggregates = [
        agg_expr.alias(name)
        for name, agg_expr in {"rows": F.count("*"), **totals}.items()
    ]
    with versions.publishing(
        rows.sparkSession, path
    ) as version_dir, _translate_parse_errors():
        write_fn(rows.observe(observation, *aggregates).write, version_dir)
    return observation.get


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or the first data file under it, has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet") or any(
        file_path.endswith(".parquet") for file_path in list_data_files(spark, path)[:1]
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read at ``path``, sorted by name."""
    return sorted(unquote(uri) for uri in spark.read.text(path).inputFiles())


def is_part_file(path: str) -> bool:
    """Return whether the path names a part file written by a Spark job."""
    return path.rsplit("/", 1)[-1].startswith("part-")


def repartition_input(rows: DataFrame, path: str, splittable: bool = True) -> DataFrame:
    """Repartition to use all cores if the input is small, or its files are too few and not ``splittable``."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size(spark, path)
    num_partitions = max(num_cores, math.ceil(size_bytes / _BYTES_PER_TASK))
    too_few_files = not splittable and 2 * len(rows.inputFiles()) <= num_partitions
    return (
        rows.repartition(num_partitions)
        if too_few_files or size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


@contextmanager
def _translate_parse_errors() -> Iterator[None]:
    """Re-raise parse failures as a one-line ``ValueError`` that names the malformed file.

    Spark only detects them inside a task, so the file name is otherwise buried in a Java stack trace.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search(
            r"while reading file (\S+)\..*?MALFORMED_RECORD", str(error), re.DOTALL
        ):
            raise ValueError(
                f"{match[1]} is invalid: it is not JSON of the expected shape."
            ) from error
        if match := re.search(r"\S+ is invalid: record \d+ [a-zA-Z ]+\.", str(error)):
            raise ValueError(unquote(match[0])) from error
        raise


def _rename_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Cast to ``schema`` so that all field names, including nested ones, match its casing."""
    fields = StructType.fromDDL(schema).fields
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


def _read_json(
    spark: SparkSession, path: str, schema: str, order_column: str | None
) -> DataFrame:
    """Read each file as a JSON array or JSON Lines, as detected. Spark part files are assumed to be JSON Lines."""
    file_paths = list_data_files(spark, path)
    array_paths = [
        file_path
        for file_path in file_paths
        if not is_part_file(file_path)
        and _is_json_array_file(spark, file_path, schema.split()[0])
    ]

    def read_json_lines(source: str | list[str]) -> DataFrame:
        df = _rename_to_schema(
            _json_reader(spark).json(source, schema, mode="FAILFAST"), schema.lower()
        )
        return (
            df.withColumn(order_column, F.monotonically_increasing_id())
            if order_column
            else df
        )

    if not array_paths:
        return read_json_lines(path)
    order_columns = [F.col("position").alias(order_column)] if order_column else []
    df = read_json_arrays(spark, array_paths, schema).select("record.*", *order_columns)
    return (
        df.union(read_json_lines(sorted(jsonl_paths)))
        if (jsonl_paths := {*file_paths} - {*array_paths})
        else df
    )


def _json_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_UNLIMITED_STRING_OPTIONS)


def _is_json_array_file(spark: SparkSession, path: str, required_field: str) -> bool:
    """Return True for a JSON array and False for JSON Lines whose first record has ``required_field``.

    Raises ``ValueError`` for any other content.
    """

    def can_detect_format(prefix: str) -> bool:
        return (
            prefix.lstrip().startswith("[")
            or "\n" in prefix.lstrip()
            or len(prefix) > _MAX_SNIFF_CHARS
        )

    first_line = (
        files.read_prefix(spark, path, can_detect_format).lstrip().partition("\n")[0]
    )
    if first_line.startswith("["):
        return True
    if len(first_line) > _MAX_SNIFF_CHARS:
        # Parse an oversized record on an executor instead of the driver.
        first_line = (
            _json_reader(spark)
            .json(path, f"{required_field} string")
            .select(F.to_json(F.struct(required_field)))
            .first()[0]
        )
    try:
        record = json.loads(first_line)
    except ValueError:
        record = None
    if not (isinstance(record, dict) and required_field in record):
        raise ValueError(
            f"{path} is invalid: its root is not a JSON array, and it is not JSON Lines of records."
        )
    return False
