"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Both operations are row-wise and need no shuffle. Each input row yields one output row with all its columns, so
duplicates are preserved and empty input gives empty output. An existing column with the output name is overwritten.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cohortwise.llm.columns import quoted_col, map_texts, map_values
from cohortwise.llm.vocabularies import (
    BYTE_LEVEL_BOUNDARY,
    BYTE_LEVEL_PATTERN,
    read_vocabulary,
    split_into_segments,
)

SEGMENT_CHARS = 2**14

# tiktoken's regex engine overflows its stack on a run of about a million characters.
_MAX_MATCHER_CHARS = 2**18

_CHAR_CLASS_PATTERN = r"\\[pP]\{[^}]*\}|\\[dDsSwW]"


def encode_texts(
    documents: DataFrame,
    rank_file: str,
    *,
    pattern: str = BYTE_LEVEL_PATTERN,
    boundary: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids. Null or empty texts have no tokens, and special token strings are plain text.

    Long texts are encoded in segments of about ``segment_chars`` characters, which doesn't change the resulting ids.
    A custom ``pattern`` requires a ``boundary``: a regular expression for positions that no match spans.
    Among pairs of equal rank, the leftmost merges first. Invalid UTF-8 is encoded as U+FFFD.
    """
    if boundary is None and pattern != BYTE_LEVEL_PATTERN:
        raise ValueError(
            "Give the boundary at which texts may be cut under this pattern."
        )
    if segment_chars < 1:
        raise ValueError("A segment needs at least one character.")
    content = read_vocabulary(documents.sparkSession, rank_file)

    def make_encoder() -> Callable[[bytes], np.ndarray]:
        return _Encoder(
            content, pattern, boundary or BYTE_LEVEL_BOUNDARY, segment_chars
        ).encode

    return documents.withColumn(
        ids_column, map_texts(quoted_col(text_column), make_encoder, "array<int>")
    )


def decode_tokens(
    df: DataFrame,
    rank_file: str,
    *,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. They may not be valid UTF-8, since a token can end inside a character.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    content = read_vocabulary(df.sparkSession, rank_file)

    def make_decoder() -> Callable[[pa.ListScalar], bytes | None]:
        encoding = _load_encoding(content, BYTE_LEVEL_PATTERN)

        def decode(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid or ids.values.null_count:
                return None
            try:
                return encoding.decode_bytes(ids.values.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        return decode

    return df.withColumn(
        bytes_column, map_values(quoted_col(ids_column), make_decoder, "binary")
    )


class _Encoder:
    def __init__(
        self, content: bytes, pattern: str, boundary: str, segment_chars: int
    ) -> None:
        self.content = content
        self.pattern = pattern
        self.boundary = boundary
        self.segment_chars = segment_chars
        self.splitting = _load_encoding(content, pattern)
        self.unsplit: tiktoken.Encoding | None = None

    def encode(self, text: bytes) -> np.ndarray:
        segments = split_into_segments(
            text.decode(errors="replace"), self.segment_chars, self.boundary
        )
        return np.concatenate(
            [np.array(self._encode_segment(segment), np.int32) for segment in segments]
        )

    def _encode_segment(self, segment: str) -> list[int]:
        if len(segment) <= _MAX_MATCHER_CHARS:
            return self.splitting.encode_ordinary(segment)
        self.unsplit = self.unsplit or _load_encoding(self.content, "(?s).+")
        matches = regex.finditer(
            self.pattern,
            segment.translate(build_substitution_table(set(segment), self.pattern)),
        )
        return [
            token
            for match in matches
            for token in self.unsplit.encode_ordinary(segment[slice(*match.span())])
        ]


def build_substitution_table(characters: set[str], pattern: str) -> dict[int, str]:
    """Build a ``str.translate`` table that makes ``regex`` split text at the same positions as tiktoken.

    The two engines use different Unicode versions. If they disagree on which of the pattern's character classes a
    character belongs to, it is mapped to a substitute that ``regex`` classifies as tiktoken does the original.
    """
    char_classes = sorted(set(regex.findall(_CHAR_CLASS_PATTERN, pattern)))
    text = "".join(characters)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_regexes = list(map(regex.compile, char_classes))
    encodings = (
        tiktoken.Encoding(
            expr, pat_str=expr, mergeable_ranks=byte_ranks, special_tokens={}
        )
        for expr in char_classes
    )
    class_members = [
        set(encoding.decode(encoding.encode_ordinary(text))) for encoding in encodings
    ]

    def classify_with_regex(char: str) -> tuple[bool, ...]:
        return tuple(bool(class_regex.match(char)) for class_regex in class_regexes)

    @cache
    def find_substitute(target_flags: tuple[bool, ...]) -> str:
        return next(
            char
            for char in map(chr, range(0xA0, sys.maxunicode))
            if classify_with_regex(char) == target_flags
        )

    tiktoken_flags = {
        char: tuple(char in members for members in class_members) for char in characters
    }
    return {
        ord(char): find_substitute(flags)
        for char, flags in tiktoken_flags.items()
        if flags != classify_with_regex(char)
    }


def _load_encoding(content: bytes, pattern: str) -> tiktoken.Encoding:
    fields = content.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
