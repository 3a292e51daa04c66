"""Run file streams into stored tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.session import session_settings
from cohortwise.sources import files, records
from cohortwise.sources.keyed_table import KeyedTable

BatchId = tuple[str, int]

_PARTITION_BYTES = 2**26
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Arrivals:
    """A directory of incoming Parquet files, with its trigger and micro-batch settings.

    Without a trigger ``interval`` such as ``1 minute``, the query processes the available files and stops.
    Each micro-batch is limited to ``files_per_batch`` files if set, or else to ``bytes_per_batch`` bytes.
    ``partitions`` overrides the session's shuffle partition count, which is fixed once the query has state.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None
    bytes_per_batch: int = 2**36

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the incoming files as a streaming DataFrame with the given schema."""
        rate_limit = {"maxBytesPerTrigger": self.bytes_per_batch}
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        return (
            spark.readStream.schema(schema.lower())
            .options(**rate_limit)
            .parquet(self.folder)
        )

    def run(
        self,
        stream_df: DataFrame,
        output: str,
        store: Callable[[DataFrame, BatchId], None],
        *tables: KeyedTable,
    ) -> dict[str, int]:
        """Pass each micro-batch to ``store``, resuming from the checkpoint under ``output``.

        ``store`` also receives the batch id, which a ``KeyedTable`` uses to skip replayed batches.
        When the query stops, each of the ``tables`` is compacted if it has grown enough.
        """
        spark, checkpoint_dir = stream_df.sparkSession, f"{output}/_checkpoint"
        batch_count = 0

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            nonlocal batch_count
            store(
                batch_df,
                (
                    files.read_json(spark, f"{checkpoint_dir}/metadata")["id"],
                    batch_number,
                ),
            )
            batch_count += 1

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_settings(spark, {**_STATE_STORE_SETTINGS, **shuffle_settings}):
            query = writer.foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        for table in tables:
            table.compact()
        return {"batches": batch_count}


def revision_table(spark: SparkSession, path: str, keys: Sequence[str]) -> KeyedTable:
    """Return a table that keeps the latest revision per key, for use with ``make_revision_sink``."""
    return KeyedTable(
        spark, path, lambda df: get_latest_per_key(df, keys, ["revision"])
    )


def make_revision_sink(table: KeyedTable) -> Callable[[DataFrame, BatchId], None]:
    """Create a sink that upserts a streaming aggregation's updated rows, with the batch number as ``revision``."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not table.upsert(
            batch_df.withColumn("revision", F.lit(batch_id[1]).cast("bigint")), batch_id
        ):
            # The state store only advances when a batch is evaluated, so run it even if it was already written.
            batch_df.write.format("noop").mode("append").save()

    return write_batch


def replay_table(
    spark: SparkSession,
    source_path: str,
    staging_dir: str,
    num_batches: int = 3,
    bytes_per_batch: int = Arrivals.bytes_per_batch,
) -> Arrivals:
    """Create a backfill source that replays a Parquet table in ``num_batches`` batches, or more if its size requires.

    A table with enough files is streamed in place. Otherwise it is rewritten as smaller files in ``staging_dir``.
    """
    size_bytes = files.size(spark, source_path)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _PARTITION_BYTES)
    )
    if len(records.list_data_files(spark, source_path)) < num_batches:
        df = spark.read.parquet(source_path)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches / num_partitions)
        ).parquet(staging_dir)
        source_path = staging_dir
    if size_bytes > num_batches * bytes_per_batch:
        return Arrivals(
            source_path, partitions=num_partitions, bytes_per_batch=bytes_per_batch
        )
    return Arrivals(
        source_path,
        math.ceil(len(records.list_data_files(spark, source_path)) / num_batches),
        partitions=num_partitions,
    )
