"""Checkpoint and join helpers for iterative and multi-stage operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwise.session import materialize, session_settings, new_work_dir

# Spark's default batch sizes suit narrow rows. With thousands of values per row, a batch would take gigabytes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    Otherwise those files remain until the next garbage collection, and disk usage accumulates across loop iterations.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The setting is read when a DataFrame is created, so create a new one here.
        return materialize(df.select("*"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Parquet is much smaller than a checkpoint when values repeat.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_skewed_totals(df: DataFrame, totals_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, where the join key may be heavily skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate on
    the join key would keep its own partitioning, so it is checkpointed first.
    """
    return df.join(checkpoint_and_release(totals_df), join_key)
