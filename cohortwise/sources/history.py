"""A history table (SCD Type 2) that keeps every version of its rows and is loaded one day at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import null_to_zero
from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.sources.keyed_table import KeyedTable

_LOADS = "daily loads"


class HistoryTable:
    """Versioned rows with a ``key``, a 1-based ``version``, the ``action`` that created it and a ``valid_from`` date.

    The table is append-only: each load adds its new versions in a single commit, which also records the load date.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._log = KeyedTable(spark, path)
        self._key = key

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._log.exists()

    def last_day(self) -> date | None:
        """Return the date of the latest load, or None if there is none."""
        ordinal = self._log.last_batch(_LOADS)
        return ordinal and date.fromordinal(ordinal)

    def start(self, df: DataFrame) -> None:
        """Write the ``initial`` rows as version 1 with a null ``valid_from``."""
        initial_columns = {
            "version": F.lit(1),
            "action": F.lit("initial"),
            "valid_from": F.lit(None).cast("date"),
        }
        self._log.upsert(df.withColumns(initial_columns))

    def load(self, df: DataFrame, load_date: date) -> dict[str, int]:
        """Append the new and changed rows of ``df``, which must have one row per key. Return row counts by action."""
        if load_date <= (self.last_day() or date.min):
            raise ValueError(
                f"The history already runs to {self.last_day()}, so {load_date} can't be loaded."
            )
        row_struct = F.struct(*df.columns)
        observation = Observation()
        matched_df = self._log.read().join(df.select(self._key), self._key, "left_semi")
        latest_df = get_latest_per_key(
            matched_df.select(self._key, "version", row_struct.alias("stored")),
            [self._key],
            ["version"],
        )
        matched_action = F.when(
            row_struct.eqNullSafe(F.col("stored")), "unchanged"
        ).otherwise("updated")
        classified_df = df.join(latest_df, self._key, "left").select(
            *df.columns,
            (null_to_zero("version") + 1).alias("version"),
            F.when(F.col("version").isNull(), "inserted")
            .otherwise(matched_action)
            .alias("action"),
            F.lit(load_date).alias("valid_from"),
        )
        action_counts = (
            F.count_if(F.col("action") == action).alias(action)
            for action in ("inserted", "updated", "unchanged")
        )
        changes_df = classified_df.observe(observation, *action_counts).filter(
            F.col("action") != "unchanged"
        )
        self._log.upsert(changes_df, (_LOADS, load_date.toordinal()))
        return observation.get

    def read(self) -> DataFrame:
        """Read all versions, adding ``valid_to``: the next version's ``valid_from``, or null for the latest."""
        version_window = Window.partitionBy(self._key).orderBy("version")
        return self._log.read().withColumn(
            "valid_to", F.lead("valid_from").over(version_window)
        )

    def as_of(self, as_of_date: date | None = None) -> DataFrame:
        """Return the snapshot as of ``as_of_date`` (inclusive), or the current snapshot if no date is given."""
        history_df = self._log.read()
        if as_of_date is not None:
            history_df = history_df.filter(
                F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_date)
            )
        return get_latest_per_key(history_df, [self._key], ["version"])
