"""Read and write WARC records (ISO 28500) as rows with a raw ``header`` and a binary content ``block``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import is_true, once
from cohortwise.llm.prefix_sums import with_prefix_sum
from cohortwise.llm.storage import checkpoint_and_release
from cohortwise.sources import versions
from cohortwise.sources.records import publish_version

_CRLF = "\r\n"
_DOUBLE_CRLF = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."
_RECORD_SEPARATOR = "\n" + _VERSION_PREFIX
_CONTENT_LENGTH_PATTERN = r"(?i)\ncontent-length:[ \t]*([0-9]{1,18})"

# Maximum whitespace allowed between a block that contains nested records and the next record.
_MAX_GAP_BYTES = 64

# Size of the file offset buckets used to range-join fragments to the blocks that may contain them.
_OFFSET_BUCKET_BYTES = 2**16

# Base32 alphabets: the one Spark's conv() produces, and the standard one from RFC 4648.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def get_header_field(header: Column, field_name: str) -> Column:
    """Return the first value of a header field (case-insensitive), or null if it is missing or empty."""
    return F.nullif(
        F.trim(
            F.regexp_extract(
                header, rf"(?i)\n{re.escape(field_name)}:[ \t]*([^\r\n]*)", 1
            )
        ),
        F.lit(""),
    )


def build_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a header from the non-null fields plus the block's digest and length. Line breaks become spaces."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(F.sha1(block)),
        "Content-Length": F.octet_length(block),
    }
    lines = (
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
        )
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(f"{_VERSION_PREFIX}1"), *lines)


def digest(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to the WARC format, ``sha1:<base32>``."""

    def to_base32(hex_digits: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digits, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(F.concat(*chunks), _BASE32HEX_DIGITS, _BASE32_DIGITS)

    # Wrap the digest in a single-element array so it is evaluated once rather than once per chunk.
    return F.concat(F.lit("sha1:"), F.transform(F.array(sha1_hex), to_base32)[0])


def record_id(*key_cols: Column) -> Column:
    """Build a record ID from a name-based UUID, so it is deterministic across reruns and task retries."""
    sha256_hex = F.sha2(F.concat_ws("\n", *key_cols), 256)
    return F.regexp_replace(
        sha256_hex,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``header``, ``block`` and ``damaged``, independent of input splits.

    Spark splits the files into fragments at every line that looks like the start of a record. An initial scan finds
    fragments shorter than their declared Content-Length. Only the affected files are checkpointed to shared storage,
    where a block is reassembled with its nested records if it actually ends at the declared offset. An incorrect
    length therefore cannot exhaust memory.

    No data is dropped: a fragment that is not a valid record of its declared length is flagged as ``damaged`` and does
    not affect other records. An empty file or directory yields no records.
    """
    fragments_df = _read_fragments(spark, [versions.resolve(spark, path)])
    truncated_df = _with_block_bounds(fragments_df).filter(
        F.col("end") > F.octet_length("content")
    )
    if affected_files := [
        file for (file,) in truncated_df.select("file").distinct().collect()
    ]:
        reassembled_df = _reassemble_records(
            _read_fragments(spark, list(map(unquote, affected_files)))
        )
        fragments_df = (
            fragments_df.filter(~F.col("file").isin(affected_files))
            .select("content")
            .union(reassembled_df)
        )

    start = F.col("start")
    end = F.col("end")
    size = F.octet_length("content")
    is_valid = is_true(
        F.when(
            end <= size,
            _count_trailing_whitespace(_slice_content(end, size)) == size - end,
        )
    )
    trailer_size = F.least(
        _count_trailing_whitespace(_slice_content(start, size)),
        F.lit(len(_DOUBLE_CRLF) - 1),
    )
    validated_df = _with_block_bounds(fragments_df).withColumn(
        "damaged", once(~is_valid)
    )
    block = _slice_content(
        start, F.when(F.col("damaged"), size - trailer_size).otherwise(end)
    )
    return validated_df.select(
        F.make_valid_utf8("header").alias("header"), block.alias("block"), "damaged"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> int:
    """Publish one WARC file per partition and return the record count. Each gzip file is a single stream."""

    def write(writer: DataFrameWriter, output_dir: str) -> None:
        writer.text(output_dir, compression=compression, lineSep=_DOUBLE_CRLF)

    # The text writer passes a string's bytes through unchanged, whether or not they are UTF-8.
    content = F.concat_ws(
        _DOUBLE_CRLF, "header", F.coalesce(F.col("block").cast("string"), F.lit(""))
    )
    return publish_version(records_df.select(content), path, write)["rows"]


def _read_fragments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as fragments whose ``content`` runs from one apparent record start to the newline before the next."""
    value = F.col("value").cast("binary")
    follows_separator = F.substring(value, 1, 1).between(b"0", b"9")
    return spark.read.text(paths, lineSep=_RECORD_SEPARATOR).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        value.alias("value"),
        F.when(follows_separator, F.concat(F.lit(_VERSION_PREFIX.encode()), value))
        .otherwise(value)
        .alias("content"),
    )


def _with_block_bounds(fragments_df: DataFrame) -> DataFrame:
    """Add the ``header`` and the block's ``start`` and ``end`` offsets in the content, based on Content-Length."""
    with_header_df = fragments_df.withColumn(
        "header",
        once(F.substring_index(F.col("content").cast("string"), _DOUBLE_CRLF, 1)),
    )
    start = F.octet_length("header") + len(_DOUBLE_CRLF)
    content_length = F.regexp_extract("header", _CONTENT_LENGTH_PATTERN, 1).try_cast(
        "long"
    )
    return with_header_df.withColumns({"start": start, "end": start + content_length})


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Return the fragments' ``content``, merging each block that contains nested records back into one row."""
    checkpointed_df = checkpoint_and_release(
        fragments_df.withColumn("piece", F.monotonically_increasing_id())
    )
    content = F.col("content")
    sizes_df = _with_block_bounds(checkpointed_df).select(
        *("file", "split", "piece"),
        (F.octet_length("value") + len(_RECORD_SEPARATOR)).cast("long").alias("size"),
        (F.col("end") - F.octet_length(content)).alias("excess"),
        _count_trailing_whitespace(
            F.substring(content, -_MAX_GAP_BYTES, _MAX_GAP_BYTES)
        ).alias("gap"),
    )
    offsets_df = checkpoint_and_release(
        with_prefix_sum(sizes_df, "offset", F.col("size"), "file", ["split", "piece"])
    )
    candidate_blocks_df = offsets_df.filter("excess > 0").selectExpr(
        "file", "piece", "offset", "offset + size + excess AS end"
    )
    valid_ends_df = offsets_df.selectExpr(
        "file", "explode(sequence(offset + size - gap, offset + size)) AS end"
    )
    valid_blocks_df = checkpoint_and_release(
        candidate_blocks_df.join(valid_ends_df, ["file", "end"], "left_semi")
    )
    outer_blocks_df = valid_blocks_df.join(
        _find_nested_fragments(valid_blocks_df, valid_blocks_df).filter(
            "piece != holder"
        ),
        "piece",
        "left_anti",
    )
    assigned_df = checkpointed_df.join(
        checkpoint_and_release(_find_nested_fragments(offsets_df, outer_blocks_df)),
        "piece",
        "left",
    )

    fragment_text = (
        F.when(F.col("piece") == F.col("holder"), content)
        .otherwise(F.col("value"))
        .cast("string")
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("offset", fragment_text.alias("text")))
    )["text"]
    merged_df = (
        assigned_df.dropna(subset="holder")
        .groupBy("holder")
        .agg(F.array_join(sorted_texts, _RECORD_SEPARATOR).alias("content"))
    )
    return (
        assigned_df.filter("holder IS NULL")
        .select(content)
        .union(merged_df.select(content.cast("binary")))
    )


def _find_nested_fragments(fragments_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the ID (``piece``) and ``offset`` of fragments that start inside a block.

    ``holder`` is the ID of the enclosing block's first fragment.
    """
    buckets = F.expr(
        f"sequence(offset div {_OFFSET_BUCKET_BYTES}, end div {_OFFSET_BUCKET_BYTES})"
    )
    block_buckets_df = blocks_df.select(
        "file",
        F.explode(buckets).alias("stretch"),
        F.struct("piece", "offset", "end").alias("by"),
    )
    candidates_df = fragments_df.withColumn(
        "stretch", F.expr(f"offset div {_OFFSET_BUCKET_BYTES}")
    ).join(block_buckets_df, ["file", "stretch"])
    return candidates_df.filter("offset >= by.offset AND offset < by.end").selectExpr(
        "piece", "offset", "by.piece AS holder"
    )


def _slice_content(start: Column, end: Column) -> Column:
    return F.substring("content", (start + 1).cast("int"), (end - start).cast("int"))


def _count_trailing_whitespace(content: Column) -> Column:
    """Count the trailing whitespace bytes in a binary column."""
    return F.length(
        F.regexp_extract(F.decode(content, "ISO-8859-1"), r"(?<!\s)\s*+\z", 0)
    )
