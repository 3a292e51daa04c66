"""Helpers for comparing results and building small test DataFrames."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwise.queries.definitions import build_sql
from cohortwise.session import session_settings, create_small_df


def table(spark: SparkSession, schema: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from the given rows. Missing fields default to null."""
    return create_small_df(spark, rows, schema.lower())


def save(rows: DataFrame, path: Path) -> str:
    """Write a DataFrame to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.toArrow(), path)
    return str(path)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in a ``with`` block, including writes.

    The yielded list is populated from the event log when the block exits.
    """
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    plans: list[str] = []

    def wait_and_get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = wait_and_get_log_size()
    with session_settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        lines = log_file.read(wait_and_get_log_size() - start_offset).splitlines()
    plans += [
        json.loads(line)["physicalPlanDescription"]
        for line in lines
        if b"SQLExecutionStart" in line[:100]
    ]


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture the metrics of every task in a ``with`` block.

    A dedicated event log is written to ``folder``, which must not exist yet. The yielded list is populated from that
    log when the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = sc.getConf().remove("spark.eventLog.excludedPatterns")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_shuffled_columns(plans: list[str]) -> set[str]:
    """Return the names of all shuffled columns in plans captured by ``executed_plans``."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", "\n".join(exchange_inputs)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the named SQL query's result in DuckDB."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(build_sql(query_name)).to_arrow_table()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(
        *(
            list(zip(*arrow_table.to_pydict().values()))
            for arrow_table in (actual, expected)
        )
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows in any order, with a 1e-9 tolerance for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left == right or all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
