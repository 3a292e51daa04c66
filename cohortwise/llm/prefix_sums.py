"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.columns import unique_column_name
from cohortwise.llm.storage import checkpoint_and_release
from cohortwise.session import broadcast_if_small


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    amount: Column,
    group_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per group. Null keys form one group; ties are ordered arbitrarily.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is summed locally and then
    offset by the group's totals from earlier partitions. ``df`` is read twice and should be cheap to compute.
    """
    partition_column = unique_column_name(df, "_part")
    offset_column = unique_column_name(df, "_offset")
    partition_key = F.struct(
        F.col(group_column).alias("group"), F.spark_partition_id().alias("range")
    )
    # Range bounds are sampled. Checkpoint so that both uses, and any retry, see the same bounds.
    partitioned = checkpoint_and_release(
        df.repartitionByRange(group_column, *order_by).withColumn(
            partition_column, partition_key
        )
    )
    offset_window = Window.partitionBy(F.col(partition_column)["group"]).orderBy(
        F.col(partition_column)["range"]
    )
    offsets = (
        partitioned.groupBy(partition_column)
        .agg(F.sum(amount).alias(offset_column))
        .select(
            partition_column,
            (F.sum(offset_column).over(offset_window) - F.col(offset_column)).alias(
                offset_column
            ),
        )
        .filter(F.col(offset_column) != 0)
    )
    local_window = (
        Window.partitionBy(partition_column)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(broadcast_if_small(offsets), partition_column, "left")
        .withColumn(
            output_column,
            F.sum(amount).over(local_window)
            - amount
            + F.coalesce(offset_column, F.lit(0)),
        )
        .drop(partition_column, offset_column)
    )
