"""Tests for document quality rules, checked against a brute-force reference and hand-computed cases."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from cohortwise.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    clean_documents,
    evaluate_documents,
    measure_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples

RULES = QualityRules(max_line_documents=2)


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_offsets = {}
    for start in range(len(tokens) - 4):
        ngram_offsets.setdefault(tuple(tokens[start : start + 5]), []).append(start)
    repeated_positions = {
        start + step
        for offsets in ngram_offsets.values()
        if len(offsets) > 1
        for start in offsets
        for step in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\r", " ", "\x1c"]), max_size=60
    ).map("".join)
)
def test_metrics_match_brute_force(text):
    assert measure_text(text.encode()) == measures(text)


def test_computes_metrics_and_quality_flags_for_edge_case_rows(spark):
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 200_000),
            random_text(2, 9),
            random_text(3, 10),
        ]
    )
    result_df = evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    expected = []
    for doc_id, text in rows:
        metrics = measures(text)
        failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        expected.append((doc_id, *metrics, failed, not failed))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", *QUALITY_METRICS, "base_failed", "kept"),
        expected,
    )


def test_repeated_word_ratio_of_exactly_20_percent_passes(spark):
    rows = [
        (length, f"a b c d e {random_text(1, length)} a b c d e") for length in (39, 40)
    ]
    assert collect_tuples(
        evaluate_documents(documents(spark, rows)), "doc_id", "base_failed"
    ) == [(39, True), (40, False)]


def test_removes_frequent_lines_ignoring_case_digits_and_punctuation(spark):
    bodies = [random_text(seed, 30) for seed in range(6)]
    rows = [
        (0, f"Page 1 of 9: Accept cookies!\n{bodies[0]}\n\n-----\ntwice", "news"),
        (1, f"{bodies[1]}\n  page 22 of 310 - accept COOKIES\r\n-----\ntwice", "news"),
        (
            None,
            f"page 3 of 4 accept cookies\n-----\n{bodies[2]}\npage 5 of 6 accept cookies",
            "news",
        ),
        (3, f"Page 1 of 9: Accept cookies!\n{bodies[3]}", "blog"),
    ]
    cleaned_df = clean_documents(
        with_conflicting_columns(documents(spark, [*rows, rows[0]])), RULES
    )
    assert cleaned_df.columns == with_conflicting_columns(documents(spark, [])).columns
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (None, f"-----\n{bodies[2]}"),
        *[(0, f"{bodies[0]}\n\n-----\ntwice")] * 2,
        (1, f"{bodies[1]}\n-----\ntwice"),
        rows[3][:2],
    ]


def test_flags_mostly_boilerplate_documents_as_depleted(spark):
    boilerplate = random_text(9, 60, per_line=60)
    rows = [
        (length, f"{boilerplate}\n{random_text(length, length)}", None)
        for length in (0, 3, 12, 40, 80)
    ]
    result_df = evaluate_documents(documents(spark, rows), RULES)
    assert collect_tuples(
        result_df, "doc_id", "base_failed", "depleted", "kept", "removed_lines"
    ) == [(length, False, length < 40, length >= 40, [0]) for length, _, _ in rows]
    assert collect_tuples(clean_documents(documents(spark, rows), RULES), "doc_id") == [
        (40,),
        (80,),
    ]


def test_duplicate_documents_and_rare_lines_in_large_source_are_not_boilerplate(spark):
    duplicate_rows = [(doc_id, random_text(0, 30), "large") for doc_id in range(300)]
    unique_rows = [
        (
            doc_id,
            f"{random_text(doc_id, 30)}\n{'rare' if doc_id < 303 else ''}",
            "large",
        )
        for doc_id in range(300, 700)
    ]
    assert (
        evaluate_documents(documents(spark, duplicate_rows + unique_rows), RULES)
        .filter("size(removed_lines) > 0")
        .isEmpty()
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        evaluate_documents(documents(spark, [])).isEmpty()
        and clean_documents(documents(spark, [])).isEmpty()
    )
