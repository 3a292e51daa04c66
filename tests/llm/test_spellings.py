"""Test trie node IDs and spelling groups against brute-force word comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from cohortwise.llm.queries import find_spelling_variants
from cohortwise.llm.spellings import group_spellings, extract_word_occurrences
from cohortwise.llm.tries import build_trie_paths
from cohortwise.session import session_settings
from cohortwise.sources.records import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import executed_plans, table, collect_tuples

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def runs(text):
    return re.findall("[a-z\xc0-\xff]+", lower_ascii(text))


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left_suffix = left[prefix_length:]
    right_suffix = right[prefix_length:]
    return left != right and (
        left_suffix[1:] == right_suffix[1:]
        or left_suffix[1:] == right_suffix
        or left_suffix == right_suffix[1:]
    )


def reference_groups(occurrences, min_length=6, min_count=5, ratio=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def make_occurrences_df(spark, words):
    return table(spark, "word string", *({"word": word} for word in words))


def test_prefixes_map_one_to_one_to_nodes_across_range_partitions(spark):
    rng = random.Random(1)
    stems = ("", "", "a stem that fills several ranges ")
    keys = [
        rng.choice(stems) + "".join(rng.choices("ab\U0001f4d8", k=rng.randint(0, 7)))
        for _ in range(600)
    ]
    df = table(
        spark,
        "id bigint, key string",
        *({"id": key_id, "key": key} for key_id, key in enumerate(keys)),
    )
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        paths = dict(collect_tuples(build_trie_paths(df)))
    assert [len(paths[key_id]) for key_id in range(len(keys))] == [
        len(key) + 1 for key in keys
    ]
    prefix_nodes = {
        (key[:depth], node)
        for key_id, key in enumerate(keys)
        for depth, node in enumerate(paths[key_id])
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("aabé\U0001f4d8\n", k=rng.randint(0, 5)))
        for _ in range(900)
    }
    occurrences = [
        word
        for word in sorted(words)
        for _ in range(rng.choice((1, 2, 2, 3, 4, 8, 16, 16, 32)))
    ]
    with session_settings(spark, MANY_PARTITIONS_SETTINGS), executed_plans(
        spark
    ) as plans:
        groups = collect_tuples(
            group_spellings(
                with_conflicting_columns(
                    make_occurrences_df(spark, [*occurrences, None, None])
                ),
                0,
                2,
                2,
            )
        )
    assert groups == reference_groups(occurrences, 0, 2, 2)
    assert any(form not in (None, root) for _, form, root, *_ in groups)
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_handles_ties_doubled_letters_and_variant_chains(spark):
    counts = {
        "letter": 625,
        "better": 625,
        "leter": 125,
        "lete": 25,
        "let": 5,
        "le": 1,
        "setter": 125,
        "getter": 126,
    }
    assert collect_tuples(
        group_spellings(make_occurrences_df(spark, Counter(counts).elements()), 1, 1)
    ) == [
        ("better", None, "better", 625, 3, None),
        ("getter", None, "getter", 126, 3, None),
        ("le", "let", "letter", 1, 1, 5),
        ("let", "lete", "letter", 5, 2, 25),
        ("lete", "leter", "letter", 25, 2, 125),
        ("leter", "letter", "letter", 125, 2, 625),
        ("letter", None, "letter", 625, 4, None),
        ("setter", "better", "better", 125, 3, 625),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "xy" * 40_000
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            "ÉCOLE École école ×÷ " * 3,
            f"{long_word} {long_word} {long_word[1:]}",
            "ends ENDS end",
        ]
    )
    occurrences_df = extract_word_occurrences(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(doc_id, word) for doc_id, text in rows for word in runs(text)]
    assert Counter(collect_tuples(occurrences_df)) == Counter(expected)
    assert collect_tuples(group_spellings(occurrences_df, 1, 1, 2)) == reference_groups(
        [word for _, word in expected], 1, 1, 2
    )


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(make_occurrences_df(spark, []), ratio=1)


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    texts = collect_tuples(read_table(spark, small_dir, "documents"), "text")
    assert collect_tuples(find_spelling_variants(spark, small_dir)) == reference_groups(
        word for (text,) in texts for word in runs(text)
    )
