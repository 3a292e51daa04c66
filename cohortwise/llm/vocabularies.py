"""Load vocabulary files and split text at boundaries that preserve its tokenization."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from cohortwise.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split points that no BYTE_LEVEL_PATTERN match or lookahead crosses: the start of whitespace, and where an ASCII
# letter or digit is followed by an ASCII character of another class.
BYTE_LEVEL_BOUNDARY = (
    r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])"
)

_MAX_FILE_BYTES = 2**27


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary from a local path or Hadoop URL, checking that it is small enough to ship to executors."""
    uri = path if urlsplit(path).scheme else f"file://{Path(path).resolve()}"
    if not files.exists(spark, uri):
        raise FileNotFoundError(f"The vocabulary {path} is missing.")
    if files.size(spark, uri) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return files.read_bytes(spark, uri)


def split_into_segments(
    text: str, min_length: int, boundary_pattern: str = BYTE_LEVEL_BOUNDARY
) -> Iterator[str]:
    """Split text losslessly at the first boundary after every ``min_length`` characters."""
    find_boundary = re.compile(boundary_pattern).search
    start = 0
    while start + min_length < len(text) and (
        match := find_boundary(text, start + min_length)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
