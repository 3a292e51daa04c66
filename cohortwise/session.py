"""Session helpers: shared work directories, checkpointing, caching and bounded collection."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings don't affect results. They reduce per-query overhead, which adds up in jobs with many small steps.
DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Row limits for schema and scoring key tables collected to the driver. Override with ``spark.cohortwise.limit.<name>``.
DEFAULT_ROW_LIMITS = {
    "classes": 1_000_000,
    "courses": 10_000,
    "keyEntries": 200_000,
    "registeredFeatures": 200_000,
}


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a label set or a scoring key, exceeds its row limit."""


def create_session(
    name: str = "cohortwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and the shared directory come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions default to a temp directory deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_dir(spark).rstrip('/')}/cohortwise/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark overestimates the size of an aggregate over a large table, and would otherwise shuffle the other join side.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= max_rows
        else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for a ``with`` block and restore the previous values afterwards."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_row_limit(spark: SparkSession, limit_name: str) -> int:
    """Return the named row limit from the session config, falling back to ``DEFAULT_ROW_LIMITS``."""
    return int(
        spark.conf.get(
            f"spark.cohortwise.limit.{limit_name}", str(DEFAULT_ROW_LIMITS[limit_name])
        )
    )


def collect_bounded(rows: DataFrame, limit_name: str) -> list[Row]:
    """Collect a table that defines a schema or a model. Raise ``TooManyRowsError`` if it exceeds the named limit."""
    limit = get_row_limit(rows.sparkSession, limit_name)
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(
            f"Expected at most {limit:,} {limit_name}. Check the input or raise spark.cohortwise.limit.{limit_name}."
        )
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows. Using Arrow avoids running a Python job to read them."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
