"""A merge-on-read upsert table on plain Parquet. Write cost scales with the size of the change, not of the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.sources import files, versions

_MANIFEST_FILE = "_manifest.json"


class KeyedTable:
    """A table stored as a few Parquet parts, which ``merge`` reduces to one row per key on read.

    ``merge`` must be associative and preserve the schema, e.g. keeping the row with the highest version.
    Without it the table is append-only. Each part is a version of ``path``, and its manifest lists the
    active parts and the last micro-batch committed from each stream. Concurrent writers are not supported.
    The writer caches its last manifest, so a long-running stream avoids listing a growing number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge or (lambda df: df)
        self._max_parts = max_parts
        self._written: dict | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return versions.get_current_version(self._spark, self._path) is not None

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self._manifest()
        if not manifest["parts"]:
            raise FileNotFoundError(f"No finished table at {self._path}.")
        df = self._read_parts(
            manifest["parts"], StructType.fromJson(manifest["schema"])
        )
        return self._merge(df) if len(manifest["parts"]) > 1 else df

    def last_batch(self, stream_id: str) -> int | None:
        """Return the ID of the last batch committed from a stream, or None if there is none."""
        return (self._written or self._manifest())["batches"].get(stream_id)

    def upsert(
        self, changes_df: DataFrame, batch: tuple[str, int] | None = None
    ) -> bool:
        """Commit ``changes_df`` and return True, or return False if ``batch`` (stream ID, batch ID) is already committed."""
        manifest = self._written or self._manifest()
        last_batch_ids = dict(manifest["batches"])
        if batch is not None:
            stream_id, batch_id = batch
            if last_batch_ids.get(stream_id, -1) >= batch_id:
                return False
            last_batch_ids[stream_id] = batch_id
        retained_parts, parts_to_compact = self._plan_compaction(manifest["parts"])
        if parts_to_compact:
            changes_df = changes_df.unionByName(
                self._read_parts(parts_to_compact, changes_df.schema)
            )
        self._commit(self._merge(changes_df), retained_parts, last_batch_ids)
        return True

    def compact(self) -> None:
        """Compact all parts into one after a backfill, so reads need no shuffle.

        Skipped if the oldest part is over twice the size of the rest combined, so cost still scales with the changes.
        """
        manifest = self._manifest()
        oldest_size, *newer_sizes = self._sizes(manifest["parts"]) or [0]
        if newer_sizes and oldest_size <= 2 * sum(newer_sizes):
            self._commit(self.read(), [], manifest["batches"])

    def _commit(
        self, df: DataFrame, retained_parts: list[str], last_batch_ids: dict[str, int]
    ) -> None:
        latest_version, self._written = (
            self._written and self._written["parts"][-1],
            None,
        )
        with versions.publishing(
            self._spark, self._path, after=latest_version
        ) as version_dir:
            df.write.parquet(version_dir)
            parts = [*retained_parts, version_dir.rsplit("/", 1)[-1]]
            manifest = {
                "parts": parts,
                "batches": last_batch_ids,
                "schema": df.schema.jsonValue(),
            }
            files.write_json(self._spark, f"{version_dir}/{_MANIFEST_FILE}", manifest)
        self._written = manifest

    def _sizes(self, parts: list[str]) -> list[int]:
        return [files.size(self._spark, f"{self._path}/{part}") for part in parts]

    def _plan_compaction(self, parts: list[str]) -> tuple[list[str], list[str]]:
        """At ``max_parts``, select the newest parts to compact, adding older ones while at most twice their total size."""
        if len(parts) < self._max_parts:
            return parts, []
        sizes = self._sizes(parts)
        start_index = len(parts) - 1
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        return parts[:start_index], parts[start_index:]

    def _read_parts(self, parts: list[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{part}" for part in parts)
        )

    def _manifest(self) -> dict:
        version_dir = versions.get_current_version(self._spark, self._path)
        if version_dir is None:
            return {"parts": [], "batches": {}}
        return files.read_json(self._spark, f"{version_dir}/{_MANIFEST_FILE}")
