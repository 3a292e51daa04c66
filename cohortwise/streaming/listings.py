"""Streaming ingestion of the listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import listings
from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.plans.stages import Report, reported
from cohortwise.session import cached
from cohortwise.sources import schemas
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.records import read_records
from cohortwise.streaming.runner import Arrivals, BatchId


def listings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of online courses, each with its source position in the feed, if any."""
    return KeyedTable(
        spark,
        f"{output}/listings",
        lambda df: get_latest_per_key(df, ["id"], listings.FEED_ORDER),
    )


def quarantine_table(spark: SparkSession, output: str, name: str) -> KeyedTable:
    """Return the ``bad_entries`` or ``rejected_rows`` table, deduplicated across repeated deliveries of an entry."""
    return KeyedTable(spark, f"{output}/{name}", DataFrame.distinct)


def follow_listings(
    spark: SparkSession, arrivals: Arrivals, output: str, initial: str | None = None
) -> Report:
    """Upsert feed entries into a table seeded from ``initial``. Late entries never overwrite newer ones."""
    table = listings_table(spark, output)
    bad_entries, rejected_rows = (
        quarantine_table(spark, output, name)
        for name in ("bad_entries", "rejected_rows")
    )
    if initial and not table.exists():
        null_feed_position = {
            "entry_id": F.lit(None).cast("bigint"),
            "position": F.lit(None).cast("int"),
        }
        table.upsert(
            read_records(spark, initial, schemas.LISTING).withColumns(
                null_feed_position
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(listings.parse_entries(batch_df, store=False)) as entries_df:
            listings_df = listings.flatten(entries_df).withColumnRenamed(
                "scraped_at", "last_updated"
            )
            bad_entries.upsert(listings.bad_entries(entries_df), batch_id)
            rejected_rows.upsert(listings_df.filter("rejected"), batch_id)
            accepted_df = listings_df.filter(~F.col("rejected"))
            table.upsert(
                accepted_df.select(
                    *listings.LISTING_COLUMNS, "last_updated", *listings.FEED_ORDER
                ),
                batch_id,
            )

    return reported(
        "follow_listings",
        **arrivals.run(
            arrivals.read(spark, schemas.FEED_ENTRY), output, write_batch, table
        ),
    )
