"""Detect licences by hashing normalized text, so that legally insignificant differences don't affect matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import once
from cohortwise.llm.columns import quoted_col, text_or_empty
from cohortwise.llm.known_licenses import PUBLISHED_DIGESTS, get_built_in_texts
from cohortwise.session import broadcast_if_small, create_small_df

# Equivalent spellings from the SPDX matching guidelines, lowercased and without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that state terms or begin a licence. They are never part of a holder's name, so they end a copyright notice.
LICENSE_TERM_WORDS = (
    "all any are available be can commercial distributed do everyone except for forbidden free granted has have if "
    "in is it licence licenced license licensed may must no non not on only or permission personal prohibited "
    "proprietary redistribution released see shall some subject that this to under unless use will with without you"
).split()

# Words that can follow "copyright" at the start of a wrapped licence line. Such lines are not copyright notices.
NON_HOLDER_WORDS = "and disclaimer holder holders interest law laws notice notices owner owners statement the".split()

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n]{0,20}"
_DATED_COPYRIGHT_PATTERN = (
    r"(?:\bcopyright:? *(?:©|\(c\)|(?=\d{4}|[<\[{]))|©|\(c\) *(?=\d{4}|copyright))"
)
# A holder's name extends to the end of the sentence or line. A period after an initial or company suffix doesn't end it.
_NAME_PART_PATTERN = rf"[ ,]*+(?![^\p{{L}}\s]*(?:{'|'.join(LICENSE_TERM_WORDS)})(?![\p{{L}}\p{{N}}@]))[^\s,;]*[^\s,;.]"
_HOLDER_PATTERN = rf"(?:{_NAME_PART_PATTERN}(?:(?<=\b\p{{L}}|\bco|\bcorp|\binc|\bltd|\d{{4}})\.)?){{0,24}}+"
_UNDATED_COPYRIGHT_PATTERN = rf"^{_DECORATION_PATTERN}copyright:? (?! *(?:{'|'.join(NON_HOLDER_WORDS)})\b){_HOLDER_PATTERN}(?=\.? *$|\.? *all rights)"
_COPYRIGHT_NOTICE_PATTERN = rf"(?:{_DATED_COPYRIGHT_PATTERN}{_HOLDER_PATTERN}|{_UNDATED_COPYRIGHT_PATTERN})(?:\.?(\s*){_DECORATION_PATTERN}all rights reserved)?"
_LIST_MARKER_PATTERN = (
    rf"(?:^{_DECORATION_PATTERN}|[.:;] +\(?)(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)](?= )"
)


def load_built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return common short licences and notices as a DataFrame of ``license_id`` and ``text``."""
    rows = (
        {"license_id": license_id, "text": text}
        for license_id, text in get_built_in_texts()
    )
    return create_small_df(spark, rows, "license_id string, text string")


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read licences from a directory with one file per licence, named by identifier as in the SPDX licence list."""
    texts_df = spark.read.text(path, wholetext=True)
    return texts_df.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license_id", "text")


def scan_licenses(
    documents: DataFrame,
    licenses: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each full text and each of its lines against ``licenses`` (license_id, text) or the built-in licences.

    Returns the id, ``line_number``, the SHA-256 ``digest`` and ``license_id``. Each input row produces one row for
    its full text, with a null line number and a null ``license_id`` if unmatched. Each line that matches a known
    notice produces an additional row, with a 1-based line number. Matching ignores case, whitespace, punctuation,
    list markers, copyright notices and spelling variants. Any other difference prevents a match, even on the same
    line as a notice. Long built-in licences are matched by the precomputed digests of their published texts.

    Null text is treated as empty, and text that is empty after normalization never matches. Long texts are not
    truncated. If licences share a digest, the identifier that sorts first is used. Null ids and duplicate rows are
    preserved, empty input returns an empty result, and other columns are ignored. The documents are never shuffled.
    """
    spark = documents.sparkSession
    published_digests = PUBLISHED_DIGESTS if licenses is None else {}
    published_rows = (
        {"id": license_id, "digest": digest}
        for license_id, digests in published_digests.items()
        for digest in digests
    )
    lookup_df = (
        compute_digests(
            load_built_in_licenses(spark) if licenses is None else licenses,
            F.col("license_id"),
            text_or_empty("text"),
        )
        .filter("line_number IS NULL AND digest != sha2('', 256)")
        .select("id", "digest")
        .union(create_small_df(spark, published_rows, "id string, digest string"))
    )
    lookup_df = broadcast_if_small(
        lookup_df.groupBy("digest").agg(F.min("id").alias("license_id")),
        max_rows=200_000,
    )
    return (
        compute_digests(documents, quoted_col(id_column), text_or_empty(text_column))
        .join(lookup_df, "digest", "left")
        .join(
            lookup_df.toDF("verbatim_digest", "verbatim_id"), "verbatim_digest", "left"
        )
        .withColumn("license_id", F.coalesce("license_id", "verbatim_id"))
        .filter("line_number IS NULL OR license_id IS NOT NULL")
        .select(F.col("id").alias(id_column), "line_number", "digest", "license_id")
    )


def compute_digests(df: DataFrame, identifier: Column, text: Column) -> DataFrame:
    """Return ``id``, ``line_number`` and ``digest`` for each full text and each of its lines.

    Detection of copyright notices and list markers depends on line wrapping, and long licences contain many of them.
    A full text that contains any therefore also gets a ``verbatim_digest``, computed without stripping them.
    """
    lowercased = F.replace(
        F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    verbatim_text = F.replace(_strip_non_alphanumeric("lowered"), F.lit("\n"))
    text_and_lines = F.concat(
        F.array(F.replace("bare", F.lit("\n"))), F.split("bare", "\n")
    )
    return (
        df.select(identifier.alias("id"), once(lowercased).alias("lowered"))
        .withColumn("plain", once(_strip_notices_and_markers(F.col("lowered"))))
        .withColumn(
            "verbatim",
            once(
                F.when(
                    F.col("plain") != F.col("lowered"), _canonical_digest(verbatim_text)
                )
            ),
        )
        .select("id", "verbatim", once(_strip_non_alphanumeric("plain")).alias("bare"))
        .select("id", "verbatim", F.posexplode(text_and_lines).alias("place", "form"))
        .select(
            "id",
            F.nullif("place", F.lit(0)).alias("line_number"),
            _canonical_digest(F.col("form")).alias("digest"),
            F.when(F.col("place") == 0, F.col("verbatim")).alias("verbatim_digest"),
        )
    )


def _strip_notices_and_markers(text: Column) -> Column:
    """Remove copyright notices and list markers, keeping line breaks within notices to preserve line numbers."""
    has_notice = text.contains("copyright") | text.contains("©") | text.contains("(c)")
    without_notices = F.when(
        has_notice, F.regexp_replace(text, f"(?md){_COPYRIGHT_NOTICE_PATTERN}", "$1")
    ).otherwise(text)
    return F.regexp_replace(without_notices, f"(?md){_LIST_MARKER_PATTERN}", "")


def _strip_non_alphanumeric(column_name: str) -> Column:
    return F.regexp_replace(
        F.replace(column_name, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _canonical_digest(text: Column) -> Column:
    canonical_text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return F.sha2(canonical_text, 256)
