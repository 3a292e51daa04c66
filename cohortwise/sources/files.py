"""File metadata and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_FIRST_CHUNK_BYTES = 2**13
_CHUNK_BYTES = 2**24


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names_descending(
    spark: SparkSession, path: str, pattern: str
) -> Iterator[str]:
    """Yield the entry names matching a glob pattern in descending order, or nothing if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        for status in reversed(
            fs.globStatus(_get_hadoop_class(spark, "fs.Path")(hadoop_path, pattern))
        ):
            yield status.getPath().getName()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a SHA-256 digest of the names, sizes and modification times of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    entries = []
    while listing.hasNext():
        status = listing.next()
        entries.append(
            f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
        )
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def read_chunks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield a file's content in chunks of increasing size, decompressing it based on its extension."""
    chunk_size = _FIRST_CHUNK_BYTES
    with closing(_open_input_stream(spark, path)) as stream:
        while chunk := bytes(stream.readNBytes(chunk_size)):
            yield chunk
            chunk_size = min(16 * chunk_size, _CHUNK_BYTES)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory."""
    return b"".join(read_chunks(spark, path))


def read_prefix(
    spark: SparkSession, path: str, should_stop: Callable[[str], object]
) -> str:
    """Read a UTF-8 file in chunks until the text so far satisfies ``should_stop`` or the file ends."""
    content, prefix = b"", ""
    with closing(read_chunks(spark, path)) as chunks:
        for chunk in chunks:
            content += chunk
            if should_stop(prefix := content.decode("utf-8-sig", errors="replace")):
                break
    return prefix


def concatenate(
    spark: SparkSession,
    path: str,
    part_paths: Sequence[str],
    header: bytes,
    footer: bytes,
    skip: int,
) -> None:
    """Concatenate ``header``, the part files and ``footer`` into a new file, using constant memory.

    Parts are decompressed based on their extensions. The first ``skip`` bytes of their combined content are dropped.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        target.write(bytearray(header))
        for part_path in filter(partial(size, spark), part_paths):
            with closing(_open_input_stream(spark, part_path)) as source:
                skip -= len(source.readNBytes(skip))
                source.transferTo(target)
        target.write(bytearray(footer))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON file."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The required file {path} is missing.")
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a small JSON file."""
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode("utf-8")
    )


def _open_input_stream(spark: SparkSession, path: str) -> JavaObject:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    return (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
