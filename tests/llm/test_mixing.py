"""Tests for corpus mixing, checked against hand-computed targets and a sequential budget allocation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortwise.llm.mixing import CorpusMixer
from cohortwise.session import session_settings
from tests.llm.corpus import documents, random_text, with_conflicting_columns, words
from tests.support import table, collect_tuples


def weights(spark, weight_by_source):
    rows = (
        {"source": source, "weight": weight}
        for source, weight in weight_by_source.items()
    )
    return table(spark, "source string, weight double", *rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 100, "é": 400, "\U0001f4d8": 0, None: 490}
    mixer = CorpusMixer(
        documents(
            spark,
            [(size, random_text(size, size), source) for source, size in sizes.items()],
        )
    )
    weights_df = mixer.repeating_weights([5, 2, 1])
    assert dict(collect_tuples(weights_df)) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "\U0001f4d8": 5,
        None: 2,
    }
    targets = dict(
        collect_tuples(
            mixer.targets(weights_df, 1.5 * mixer.total_size, 2), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"Z": 20, "a": 200, "é": 1280 / 3, "\U0001f4d8": 0, None: 2560 / 3}
    )
    capped_targets = dict(
        collect_tuples(mixer.targets(weights_df, 10**6, 2), "source", "target")
    )
    assert capped_targets == {source: 2 * size for source, size in sizes.items()}


def test_fills_each_source_budget_exactly_in_hash_order(spark):
    sources = ["hot", "hot", "hot", "small", None, "unwanted"]
    rows = [
        (doc_id, f" \n{random_text(doc_id, doc_id % 23)} ", sources[doc_id % 6])
        for doc_id in range(240)
    ]
    rows += [
        (None, "a text without an id", "hot"),
        (300, None, "hot"),
        (301, random_text(0, 50_000), "long"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    weights_df = weights(
        spark, {"hot": 1, "small": 1, None: 0.2, "long": 30, "absent": 9}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixer = CorpusMixer(input_df)
        targets_df = mixer.targets(weights_df, 32_200, 3)
        planned_counts = dict(collect_tuples(mixer.plan(targets_df), "doc_id", "taken"))
        mixed_df = mixer.mix(targets_df)

    sorted_rows = input_df.orderBy(
        F.xxhash64(F.lit(42), "doc_id", F.coalesce("text", F.lit("")))
    ).collect()
    expected = Counter()
    for source, budget in {
        "hot": 1000,
        "small": 1000,
        None: 200,
        "long": 30_000,
    }.items():
        for row in [row for row in sorted_rows if row["source"] == source] * 3:
            expected[row["doc_id"]] += (
                allocated := min(budget, len(words(row["text"])))
            )
            budget -= allocated
    assert planned_counts == {doc_id: expected[doc_id] for doc_id, _, _ in rows}

    assert mixed_df.columns == input_df.columns
    output_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in rows}
    for doc_id, text in collect_tuples(mixed_df, "doc_id", "text"):
        assert (
            texts[doc_id].startswith(text)
            and words(text) == words(texts[doc_id])[: len(words(text))] != []
        )
        output_counts[doc_id] += len(words(text))
    assert output_counts == expected

    reordered_mixer = CorpusMixer(documents(spark, rows[::-1]).repartition(7))
    assert (
        dict(collect_tuples(reordered_mixer.plan(targets_df), "doc_id", "taken"))
        == planned_counts
    )


def test_duplicate_rows_split_budget_evenly(spark):
    mixer = CorpusMixer(documents(spark, [(1, "a b c d", "only")] * 2))
    targets_df = mixer.targets(weights(spark, {"only": 1}), 13, 2)
    assert collect_tuples(mixer.plan(targets_df)) == [(1, 4, 8, 13.0, 6)] * 2
    assert (
        collect_tuples(mixer.mix(targets_df), "text")
        == [("a b",)] * 2 + [("a b c d",)] * 2
    )


def test_size_column_overrides_word_counts(spark):
    docs_df = documents(spark, [(doc_id, "x", "only") for doc_id in range(5)])
    mixer = CorpusMixer(
        docs_df.withColumn("tokens", F.nullif("doc_id", F.lit(1))), size_column="tokens"
    )
    plan_df = mixer.plan(mixer.targets(weights(spark, {"only": 1}), 7, 1))
    assert collect_tuples(plan_df.agg(F.sum("size"), F.sum("taken"))) == [(9, 7)]


def test_empty_input_returns_empty_output(spark):
    mixer = CorpusMixer(documents(spark, []))
    assert mixer.plan(
        mixer.targets(mixer.repeating_weights([1]), mixer.total_size, 2)
    ).isEmpty()
