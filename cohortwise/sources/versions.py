"""Versioned outputs that are replaced atomically on rerun.

Each write goes to a new numbered directory under the output path and becomes visible only once its commit
marker exists. Readers use the latest committed version, so a failed job leaves the previous output
in place, and a job can safely read the table it is replacing. Old versions are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from cohortwise.sources import files

COMMIT_FILE = "_COMMITTED"
_DOCUMENT_FILE = "document.json"
_VERSION_DIGITS = 8


@contextmanager
def publishing(
    spark: SparkSession, path: str, after: str | None = None
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds.

    A writer that has just published the latest version can pass its name as ``after`` to skip the directory listing.
    """
    next_version = (
        int((after or next(_list_versions_descending(spark, path), "v0"))[1:]) + 1
    )
    version_dir = f"{path}/v{next_version:0{_VERSION_DIGITS}d}"
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{COMMIT_FILE}", b"")


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    for version in _list_versions_descending(spark, path):
        if files.exists(spark, f"{path}/{version}/{COMMIT_FILE}"):
            return f"{path}/{version}"
    return None


def resolve_path(spark: SparkSession, path: str) -> str | None:
    """Return the current version of a versioned path or an unversioned path as is, or None if neither exists."""
    if any(_list_versions_descending(spark, path)):
        return get_current_version(spark, path)
    return path if files.exists(spark, path) else None


def resolve(spark: SparkSession, *candidate_paths: str) -> str:
    """Return the resolved location of the first candidate path that exists."""
    for path in candidate_paths:
        if resolved_path := resolve_path(spark, path):
            return resolved_path
    raise FileNotFoundError(f"No finished input at {' or '.join(candidate_paths)}.")


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Publish a small JSON document, such as a feature list or model metadata."""
    with publishing(spark, path) as version_dir:
        files.write_json(spark, f"{version_dir}/{_DOCUMENT_FILE}", document)


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document published by ``write_document``."""
    return files.read_json(spark, f"{resolve(spark, path)}/{_DOCUMENT_FILE}")


def _list_versions_descending(spark: SparkSession, path: str) -> Iterator[str]:
    return files.list_names_descending(spark, path, "v" + "[0-9]" * _VERSION_DIGITS)
