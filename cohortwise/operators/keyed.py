"""Key-based operations: deduplication to the latest row, and upserts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import named

# Target number of rows per task for aggregations and sorts.
TASK_ROWS_SETTING = "spark.cohortwise.taskRows"
DEFAULT_TASK_ROWS = "500000"


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses all cores and keeps partition size stable as the table grows.

    This triggers a row count, which does not read any column data for Parquet.
    """
    spark = rows.sparkSession
    if rows.isStreaming:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(
        rows.count() / int(spark.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    )
    return max(required_partitions, spark.sparkContext.defaultParallelism)


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **totals: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key, plus any aggregates in ``totals``.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row per task.
    """
    value_columns = [
        column for column in rows.columns if column not in keys and column not in totals
    ]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("last")
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *named(totals))
        .select(*keys, "last.*", *totals)
    )


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes_df``, which must have unique keys, into ``target_df``. Each input is scanned once."""
    row = F.struct(*target_df.columns)
    joined_df = target_df.select(key, row.alias("old")).join(
        changes_df.select(key, row.alias("new")), key, "full"
    )
    return joined_df.select(F.coalesce("new", "old").alias("row")).select("row.*")


def merge_into(table: str, changes_df: DataFrame, key: str) -> None:
    """Upsert ``changes_df`` in place into a table whose catalog supports ``MERGE INTO``."""
    writer = changes_df.alias("changes").mergeInto(
        table, F.col(f"{table}.{key}") == F.col(f"changes.{key}")
    )
    try:
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()
    except UnsupportedOperationException as exc:
        raise ValueError(
            f"The catalog of {table} can't merge. Load into a folder of buckets instead."
        ) from exc
