"""Exact ranks, running totals and quantiles that avoid processing a whole group in a single task.

Rows are partitioned by a ``bucket``: a coarse key that preserves the sort order. Window functions run within
each bucket, and only the per-bucket totals are accumulated across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.session import materialize


def with_running_total(
    df: DataFrame,
    output_column: str,
    weight: Column,
    order_by: Column | str,
    bucket: Column,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` within each group as ``output_column``, plus ``group_total``."""
    bucket_keys = [*group_columns, "_bucket"]
    df = df.withColumns({"_bucket": bucket, "_weight": weight})
    group_window = Window.partitionBy(*group_columns).orderBy("_bucket")
    offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("_weight").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(group_window) - F.col("size")).alias("_offset"),
            F.sum("size").over(Window.partitionBy(*group_columns)).alias("group_total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(output_column, F.sum("_weight").over(bucket_window))
        .join(offsets_df, bucket_keys)
        .withColumn(output_column, F.col(output_column) + F.col("_offset"))
        .drop("_bucket", "_weight", "_offset")
    )


def with_row_number_by_text(
    df: DataFrame,
    output_column: str,
    text_column: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group in code-point order of ``text_column``, which must be unique per group."""
    bucketed_df = with_sampled_range_bucket(df, "_range", *group_columns, text_column)
    ranked_df = with_running_total(
        bucketed_df,
        output_column,
        F.lit(1),
        text_column,
        F.col("_range"),
        group_columns,
    )
    return ranked_df.select(*df.columns, F.col(output_column).cast("int"))


def with_sampled_range_bucket(
    df: DataFrame, output_column: str, *order_columns: str
) -> DataFrame:
    """Range-partition rows into numbered buckets of roughly equal size, even if values share a common prefix.

    The bounds are sampled, so the result is checkpointed to keep them consistent across reuse and retries.
    """
    return materialize(
        df.repartitionByRange(*order_columns).withColumn(
            output_column, F.spark_partition_id()
        )
    )


def with_row_number_by_value(
    df: DataFrame, output_column: str, value_column: str
) -> DataFrame:
    """Add a 1-based row number ordered by a unique numeric column. ``df`` is scanned three times."""
    bucketed_df = with_range_bucket(df, "_range", value_column)
    return with_running_total(
        bucketed_df, output_column, F.lit(1), value_column, F.col("_range")
    ).select(*df.columns, output_column)


def with_range_bucket(
    df: DataFrame, output_column: str, value_column: str
) -> DataFrame:
    """Bin a numeric column into buckets of roughly equal row counts, one per shuffle partition.

    The bounds are computed eagerly, so a recomputed partition gets the same buckets.
    """
    num_buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = df.approxQuantile(
        value_column,
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits = [-math.inf, *sorted({0.0, *bounds}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=value_column, outputCol=output_column
    ).transform(df)


def quantile_from_counts(
    value: Column,
    count: Column,
    running_count: Column,
    total_count: Column,
    probability: float,
) -> Column:
    """Return an aggregate expression for the interpolated quantile, given distinct values and their counts."""
    position = (total_count - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(
            F.when((running_count - count <= index) & (index < running_count), value)
        )

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def exact_median(
    df: DataFrame, value: Column, max_values: int = 100_000
) -> float | None:
    """Return the exact, interpolated median of the non-null values, or ``None`` if there are none.

    ``max_values`` limits the distinct values collected to the driver. While there are more, the range that
    contains the median is narrowed using approximate quantiles and exact counts.
    """
    counts_df = (
        df.groupBy(value.alias("value")).count().filter(F.col("value").isNotNull())
    )
    offset, total_count = 0, None
    while len(value_counts := counts_df.limit(max_values + 1).collect()) > max_values:
        buckets = (
            with_range_bucket(counts_df, "range", "value")
            .groupBy("range")
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.sum("count").alias("count"),
            )
        )
        buckets = sorted(buckets.collect())
        total_count = total_count or sum(bucket["count"] for bucket in buckets)
        (lower, offset), (upper, _) = _locate_median_buckets(
            buckets, offset, total_count
        )
        if lower is not upper:
            return (lower["high"] + upper["low"]) / 2
        counts_df = counts_df.filter(
            F.col("value").between(lower["low"], lower["high"])
        )
    if not value_counts:
        return None
    (lower, _), (upper, _) = _locate_median_buckets(
        sorted(value_counts),
        offset,
        total_count or sum(row["count"] for row in value_counts),
    )
    return (lower["value"] + upper["value"]) / 2


def _locate_median_buckets(
    buckets: Sequence, offset: int, total_count: int
) -> list[tuple]:
    """For each of the two middle positions, return the bucket containing it and the row count before that bucket."""
    median_buckets = []
    for bucket in buckets:
        median_buckets += [
            (bucket, offset)
            for position in ((total_count - 1) // 2, total_count // 2)
            if 0 <= position - offset < bucket["count"]
        ]
        offset += bucket["count"]
    return median_buckets
