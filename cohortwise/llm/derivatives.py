"""Metadata (WAT) and plain-text (WET) records derived from the responses in a web archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import named, once
from cohortwise.llm import warc
from cohortwise.llm.columns import map_texts
from cohortwise.llm.responses import HTTP_RESPONSE_SCHEMA, read_response
from cohortwise.session import materialize

MAX_INFLATED_BYTES = 2**28


def derive_records(
    records_df: DataFrame, max_inflated_bytes: int | None = MAX_INFLATED_BYTES
) -> DataFrame:
    """Derive a metadata record from each response (``header``, ``block``), plus a conversion record for HTML or text.

    Both reference the response by its id, URI and date, and reuse its date so that reruns are deterministic. The
    metadata is JSON containing all WARC and HTTP headers in their original order, whether the block is complete, the
    declared and computed digests, the page's title, meta tags and links, and the conversion record's id. The conversion
    contains the page's full text in UTF-8. The output columns are ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest``, ``header`` and ``block``.

    Other record types and rows with a null header are skipped. An unreadable response (a null or empty block, a
    corrupt, truncated or unknown encoding, or a payload that decompresses beyond ``max_inflated_bytes``, unless that is
    None) produces a metadata record that reports the error. If a block doesn't match its declared length, its
    conversion is marked ``WARC-Truncated``. Missing header fields are omitted, and the first occurrence of a repeated
    WARC or HTTP field is used. Payloads are converted in full regardless of length. Duplicate rows produce duplicate
    records, empty input produces none, and other columns are ignored. No shuffle is required.
    """
    header, block, source, http = (
        F.col(name) for name in ("header", "block", "source", "http")
    )
    warc_field_names = (
        "Record-ID",
        "Target-URI",
        "Date",
        "Block-Digest",
        "Payload-Digest",
    )
    source_fields = {
        name: warc.get_header_field(header, f"WARC-{name}") for name in warc_field_names
    } | {"actual": warc.digest(F.sha1(block))}
    source_fields["complete"] = warc.get_header_field(
        header, "Content-Length"
    ).try_cast("long") == F.octet_length(block)
    parsed_response = map_texts(
        block,
        lambda: partial(read_response, max_inflated_bytes=max_inflated_bytes),
        HTTP_RESPONSE_SCHEMA,
    )
    responses_df = records_df.filter(
        F.lower(warc.get_header_field(header, "WARC-Type")) == "response"
    ).select(
        header,
        F.inline(
            F.array(
                F.struct(
                    F.struct(*named(source_fields)).alias("source"),
                    parsed_response.alias("http"),
                )
            )
        ),
    )

    def build_record_id(warc_type: str) -> Column:
        return warc.record_id(F.lit(warc_type), header, source["actual"])

    def build_record(
        warc_type: str, media_type: str, content: Column, sibling_id: Column
    ) -> Column:
        fields = {
            "warc_type": F.lit(warc_type),
            "record_id": build_record_id(warc_type),
            "sibling": sibling_id,
        }
        return F.struct(
            *named(
                fields
                | {"media_type": F.lit(media_type), "block": content.cast("binary")}
            )
        )

    conversion_id = F.when(http["text"].isNotNull(), build_record_id("conversion"))
    derived_records = F.array(
        build_record(
            "metadata",
            "application/json",
            _build_envelope_json(conversion_id),
            conversion_id,
        ),
        build_record(
            "conversion",
            "text/plain; charset=utf-8",
            http["text"],
            F.lit(None).cast("string"),
        ),
    )
    header_fields = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": source["Date"],
        "WARC-Target-URI": source["Target-URI"],
        "WARC-Refers-To": source["Record-ID"],
        "WARC-Concurrent-To": F.col("sibling"),
        "WARC-Source-Payload-Digest": F.col("source_digest"),
        "WARC-Truncated": F.when(
            (F.col("warc_type") == "conversion") & ~source["complete"], "unspecified"
        ),
        "Content-Type": F.col("media_type"),
    }
    return (
        responses_df.withColumn(
            "payload_digest", once(warc.digest(http["payload_sha1"]))
        )
        .select(
            source,
            F.coalesce(source["Payload-Digest"], "payload_digest").alias(
                "source_digest"
            ),
            F.inline(derived_records),
        )
        .filter(block.isNotNull())
        .select(
            "warc_type",
            "record_id",
            source["Record-ID"].alias("refers_to"),
            source["Target-URI"].alias("target_uri"),
            "source_digest",
            warc.build_header(header_fields, block).alias("header"),
            block,
        )
    )


def build_derivatives(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_inflated_bytes: int | None = MAX_INFLATED_BYTES,
) -> dict[str, int]:
    """Read WARC files, write the derived records as WARC files under ``wat`` and ``wet``, and return counts by type.

    An empty archive produces files with no records.
    """
    derived_df = derive_records(warc.read_warc(spark, input_path), max_inflated_bytes)
    records_df = materialize(derived_df.select("warc_type", "header", "block"))
    return {
        warc_type: warc.write_warc(
            records_df.filter(F.col("warc_type") == warc_type),
            f"{output_path}/{subdir}",
        )
        for warc_type, subdir in (("metadata", "wat"), ("conversion", "wet"))
    }


def _build_envelope_json(conversion_id: Column) -> Column:
    source, http = F.col("source"), F.col("http")

    def parse_header_line(line: Column) -> Column:
        parts = F.split(line, ":", 2)
        return F.struct(
            F.get(parts, 0).alias("name"), F.trim(F.get(parts, 1)).alias("value")
        )

    def compare_digests(declared: Column, actual: Column) -> Column:
        matches = F.when(
            declared.rlike("(?i)^sha1:[a-z2-7]{32}$"),
            F.upper(declared) == F.upper(actual),
        )
        return F.struct(
            declared.alias("stated"), actual.alias("actual"), matches.alias("matches")
        )

    header_lines = F.split("header", r"\r?\n(?![ \t])")
    envelope = {
        "refers_to": source["Record-ID"],
        "conversion": conversion_id,
        "warc_headers": F.transform(
            F.filter(header_lines, lambda line: line.contains(":")), parse_header_line
        ),
        "complete": source["complete"],
        "block_digest": compare_digests(source["Block-Digest"], source["actual"]),
        "payload_digest": compare_digests(
            source["Payload-Digest"], F.col("payload_digest")
        ),
        "http_headers": http["headers"],
    }
    passthrough_fields = (
        "status",
        "media_type",
        "payload_length",
        "error",
        "title",
        "metas",
        "links",
    )
    return F.to_json(
        F.struct(*named(envelope | {name: http[name] for name in passthrough_fields}))
    )
