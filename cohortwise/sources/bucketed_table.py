"""A copy-on-write upsert table on plain Parquet. Loads rewrite only the affected buckets, and reads need no merge."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.operators.keyed import get_latest_per_key
from cohortwise.session import materialize
from cohortwise.sources import files, versions

MANIFEST_FILE = "_buckets.json"

# Spark skips underscore-prefixed directories, so one version's buckets can't be read as the full table by accident.
_DATA_DIR = "_written"
_BUCKET_COLUMN = "key_bucket"
_MIN_BUCKETS = 16


class BucketedTable:
    """A table with one row per ``key``, hash-partitioned into buckets by that key.

    Each load creates a version of ``path`` containing the buckets it changed. Its manifest maps every bucket to the
    version that last wrote it, so loads are atomic for readers. Buckets start at about ``bucket_rows`` rows, and the
    table is rebucketed whenever it doubles in size. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, bucket_rows: int = 100_000
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._bucket_rows = bucket_rows

    def exists(self) -> bool:
        """Return whether a load has been committed."""
        version_dir = versions.get_current_version(self._spark, self._path)
        return version_dir is not None and is_bucketed(self._spark, version_dir)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return read_buckets(self._spark, versions.resolve(self._spark, self._path))

    def create(
        self, initial_df: DataFrame, expected_rows: int, changes_df: DataFrame
    ) -> dict[str, int]:
        """Create the table from ``initial_df`` (about ``expected_rows`` rows) and upsert ``changes_df`` in one write."""
        changes_df = materialize(changes_df)
        return self._commit(
            initial_df, changes_df, self._layout(expected_rows + changes_df.count())
        )

    def upsert(self, changes_df: DataFrame) -> dict[str, int]:
        """Upsert rows with distinct keys. Return the ``updated`` and ``inserted`` counts and the new total ``rows``."""
        version_dir = versions.resolve(self._spark, self._path)
        changes_df = materialize(changes_df)
        manifest = files.read_json(self._spark, f"{version_dir}/{MANIFEST_FILE}")
        bucket_versions = manifest["written_in"]
        change_counts = dict(
            changes_df.groupBy(self._bucket(len(bucket_versions))).count().collect()
        )
        if (max_total_rows := manifest["rows"] + sum(change_counts.values())) > 2 * len(
            bucket_versions
        ) * self._bucket_rows:
            return self._commit(self.read(), changes_df, self._layout(max_total_rows))
        retained_versions = [
            None if bucket in change_counts else version
            for bucket, version in enumerate(bucket_versions)
        ]
        return self._commit(
            read_buckets(self._spark, version_dir, list(change_counts)),
            changes_df,
            retained_versions,
            manifest["rows"],
        )

    def _commit(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        bucket_versions: list[str | None],
        previous_row_count: int | None = None,
    ) -> dict[str, int]:
        """Merge and rewrite the affected buckets. All other buckets keep their entry in ``bucket_versions``."""
        bucket_col = self._bucket(len(bucket_versions)).alias(_BUCKET_COLUMN)
        observation = Observation()
        combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
            changes_df.withColumn("_is_new", F.lit(True))
        )
        # Repartition by bucket so the merge and the write share a single shuffle.
        bucketed_df = combined_df.select(bucket_col, "*").repartition(_BUCKET_COLUMN)
        merged_df = get_latest_per_key(
            bucketed_df,
            [_BUCKET_COLUMN, self._key],
            ["_is_new"],
            _was_there=F.bool_or(~F.col("_is_new")),
        )
        conditions = {
            "updated": "_is_new AND _was_there",
            "inserted": "NOT _was_there",
            "rows": "true",
        }
        observed_df = merged_df.observe(
            observation,
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in conditions.items()
            ),
        )
        with versions.publishing(self._spark, self._path) as version_dir:
            observed_df.select(_BUCKET_COLUMN, *existing_df.columns).write.partitionBy(
                _BUCKET_COLUMN
            ).parquet(f"{version_dir}/{_DATA_DIR}")
            for name in files.list_names_descending(
                self._spark, f"{version_dir}/{_DATA_DIR}", f"{_BUCKET_COLUMN}=*"
            ):
                bucket_versions[int(name.partition("=")[2])] = version_dir.rpartition(
                    "/"
                )[2]
            row_count = (
                observation.get["rows"]
                if previous_row_count is None
                else previous_row_count + observation.get["inserted"]
            )
            manifest = {
                "key": self._key,
                "rows": row_count,
                "written_in": bucket_versions,
                "schema": existing_df.schema.jsonValue(),
            }
            files.write_json(self._spark, f"{version_dir}/{MANIFEST_FILE}", manifest)
        return observation.get | {"rows": row_count}

    def _layout(self, row_count: int) -> list[None]:
        return [None] * max(_MIN_BUCKETS, math.ceil(row_count / self._bucket_rows))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(num_buckets))


def is_bucketed(spark: SparkSession, version_dir: str) -> bool:
    """Return whether a directory is a version of a ``BucketedTable``."""
    return files.is_directory(spark, version_dir) and files.exists(
        spark, f"{version_dir}/{MANIFEST_FILE}"
    )


def read_buckets(
    spark: SparkSession, version_dir: str, buckets: list[int] | None = None
) -> DataFrame:
    """Read the table as of the version in ``version_dir``, optionally restricted to ``buckets``."""
    manifest = files.read_json(spark, f"{version_dir}/{MANIFEST_FILE}")
    table_path = version_dir.rstrip("/").rpartition("/")[0]
    bucket_versions = manifest["written_in"]
    selected_buckets = range(len(bucket_versions)) if buckets is None else buckets
    bucket_dirs = [
        f"{table_path}/{bucket_versions[bucket]}/{_DATA_DIR}/{_BUCKET_COLUMN}={bucket}"
        for bucket in selected_buckets
        if bucket_versions[bucket]
    ]
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        *bucket_dirs
    )
