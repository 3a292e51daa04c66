"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host.

All functions here handle edge cases the same way:

- Null text is treated as empty and fails the minimum word count. Texts are never truncated.
- Documents with a null host are grouped as one host. Ids may be null or duplicated and do not affect the verdicts.
- Identical texts on one host count as one document, so duplicates can't turn their own lines into boilerplate.
- A line exactly at a threshold is kept. A line without letters or digits is always kept.
- Empty input produces empty output, and other columns do not affect the verdicts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import null_to_zero
from cohortwise.llm.columns import (
    quoted_col,
    map_texts,
    row_key,
    unique_column_name,
    text_or_empty,
)
from cohortwise.llm.storage import join_skewed_totals, checkpoint_and_release
from cohortwise.session import broadcast_if_small

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering lines and documents.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated 5-grams. A line is boilerplate if it appears in more than ``max_line_documents`` of a host's
    documents and in more than ``max_line_share`` of them. A document with removed lines is marked ``depleted`` if
    fewer than ``min_left_letters`` of its letters, or less than ``min_left_share`` of them, remain.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_left_letters: int = 40
    min_left_share: float = 0.25


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``QUALITY_METRICS``, ``base_failed``, ``kept``, ``depleted`` and ``removed_lines``.

    ``base_failed`` flags texts that fail the base checks; ``removed_lines`` lists zero-based boilerplate line numbers.
    """
    verdicts = _compute_verdicts(
        documents,
        rules,
        quoted_col(id_column),
        text_or_empty(text_column),
        quoted_col(host_column),
    )
    return verdicts.select(
        F.col("key.id").alias(id_column), *verdicts.drop("key").columns
    )


def clean_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows that pass the rules, with all columns preserved and boilerplate lines removed from the text."""
    doc_id = quoted_col(id_column)
    text = text_or_empty(text_column)
    host = quoted_col(host_column)
    change_column = unique_column_name(documents)
    change = F.col(change_column)
    changes = (
        _compute_verdicts(documents, rules, doc_id, text, host)
        .filter(~F.col("kept") | (F.size("removed_lines") > 0))
        .select(F.struct("key", "kept", "removed_lines").alias(change_column))
        .distinct()
    )
    cleaned_text = F.when(change.isNull(), quoted_col(text_column)).otherwise(
        _remove_lines(text, change["removed_lines"])
    )
    return (
        documents.join(
            changes.hint("shuffle_hash"),
            row_key(doc_id, host, text) == change["key"],
            "left",
        )
        .filter(change.isNull() | change["kept"])
        .withColumn(text_column, cleaned_text)
        .drop(change_column)
    )


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``QUALITY_METRICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [words[start:] for start in range(_WINDOW_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    repeated_words = end = 0
    for start, ngram in enumerate(zip(*shifted)):
        if ngram_counts[ngram] > 1:
            repeated_words += start + _WINDOW_WORDS - max(start, end)
            end = start + _WINDOW_WORDS
    return repeated_words


def _compute_verdicts(
    documents: DataFrame,
    rules: QualityRules,
    doc_id: Column,
    text: Column,
    host: Column,
) -> DataFrame:
    """Compute per-document verdicts from metrics and line hashes, scanning the texts only once."""
    metrics = map_texts(
        text,
        lambda: measure_text,
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )
    doc_features = checkpoint_and_release(
        documents.select(
            row_key(doc_id, host, text).alias("key"),
            F.xxhash64(host).alias("host"),
            _hash_lines(text).alias("lines"),
            metrics.alias("measures"),
        )
    )
    removals = (
        doc_features.select("key", "host", F.inline("lines"))
        .join(
            broadcast_if_small(_find_boilerplate_lines(doc_features, rules)),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("number", "letters"))).alias("lost"))
        .select(
            "key",
            F.col("lost.number").alias("removed_lines"),
            _total("lost.letters").alias("lost_letters"),
        )
    )
    word_count = F.col("n_words")
    total_letters = F.col("letters")
    removed_letters = null_to_zero("lost_letters")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    depleted = (removed_letters > 0) & (
        total_letters - removed_letters
        < F.greatest(
            F.lit(rules.min_left_letters), rules.min_left_share * total_letters
        )
    )
    return (
        doc_features.select(
            "key", "measures.*", _total("lines.letters").alias("letters")
        )
        .join(removals, "key", "left")
        .select(
            "key",
            *QUALITY_METRICS,
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            depleted.alias("depleted"),
            F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        )
    )


def _find_boilerplate_lines(doc_features: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (``host``, ``line``) hashes above both thresholds. Counts are pre-aggregated before the shuffle."""
    distinct_docs = doc_features.select(
        "host", "key.content", F.array_distinct("lines.line").alias("lines")
    ).distinct()
    host_counts = distinct_docs.groupBy("host").agg(F.count("*").alias("documents"))
    line_counts = (
        distinct_docs.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    frequent_lines = join_skewed_totals(
        line_counts.filter(F.col("count") > rules.max_line_documents),
        host_counts,
        "host",
    )
    return frequent_lines.filter(
        F.col("count") > rules.max_line_share * F.col("documents")
    ).select("host", "line")


def _hash_lines(text: Column) -> Column:
    """Return each line's index, hash and length after lowercasing, dropping spaces and punctuation, and zeroing numbers."""
    normalized = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\n]+", "")
    lines = F.transform(
        F.split(F.regexp_replace(normalized, r"\p{N}+", "0"), "\n"),
        lambda line, index: F.struct(
            index.alias("number"),
            F.xxhash64(line).alias("line"),
            F.length(line).alias("letters"),
        ),
    )
    return F.filter(lines, lambda line: line["letters"] > 0)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _total(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(0).cast("long"), lambda acc, x: acc + x)
