"""Tests for built-in query results on sample tables and edge-case rows, checked against Python reference implementations."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import combinations, cycle
from zlib import crc32

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from cohortwise.llm import queries
from cohortwise.llm.quality import QUALITY_METRICS
from cohortwise.llm.vocabularies import vocabulary_path
from cohortwise.sources.records import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, random_text, words
from tests.llm.graphs import reference_connected_components
from tests.llm.test_embeddings import make_embeddings_df
from tests.llm.test_quality import measures
from tests.llm.test_simhash import hamming_distance, slow_fingerprint
from tests.llm.test_tokens import load_encoding
from tests.support import assert_same_rows, save, collect_tuples


@pytest.fixture(scope="module")
def corpus(spark, small_dir, tmp_path_factory):
    """Write the sample documents plus edge cases, a long text and texts with a shared footer; return the directory and rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = collect_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text", "source"
    )
    texts_with_footer = [
        f"{random_text(size, 4 * size)}\nPage {size}: {random_text(0, 40, per_line=40)}"
        for size in range(1, 15)
    ]
    rows += [
        (10_000 + index, text, None)
        for index, text in enumerate(
            [*EDGE_CASE_TEXTS, random_text(99, 3000), *texts_with_footer]
        )
    ]
    save(documents(spark, rows), corpus_dir / "documents.parquet")
    return str(corpus_dir), rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_verdicts(spark, corpus):
    def normalize_lines(text):
        stripped = regex.sub(r"[^\p{L}\p{M}\p{N}\n]", "", (text or "").lower())
        return list(filter(None, regex.sub(r"\p{N}+", "0", stripped).split("\n")))

    corpus_dir, rows = corpus
    distinct_docs = {(source, text or "") for _, text, source in rows}
    expected = []
    doc_counts = Counter(source for source, _ in distinct_docs)
    line_doc_counts = Counter()
    for source, text in distinct_docs:
        line_doc_counts.update({(source, line) for line in normalize_lines(text)})
    for doc_id, text, source in rows:
        metrics = measures(text)
        total_chars = len("".join(normalize_lines(text)))
        remaining_chars = sum(
            len(line)
            for line in normalize_lines(text)
            if line_doc_counts[source, line] <= max(10, doc_counts[source] / 100)
        )
        failed = metrics[0] < 10 or 5 * metrics[4] > metrics[0]
        depleted = remaining_chars < min(total_chars, max(40, total_chars / 4))
        expected.append((doc_id, *metrics, failed, not failed and not depleted))
    assert (
        collect_tuples(
            queries.quality_verdicts(spark, corpus_dir),
            "doc_id",
            *QUALITY_METRICS,
            "base_failed",
            "kept",
        )
        == expected
    )
    assert {row[-2:] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_embedding_duplicates(spark, small_dir, tmp_path):
    sample_rows = collect_tuples(
        read_table(spark, small_dir, "embeddings"), "embedding", "label"
    )
    matrix, labels = (np.array([*column, *column[:60]]) for column in zip(*sample_rows))
    matrix[-60:] += np.linspace(0, 0.6, 60)[:, None] * matrix[60:120]
    save(
        make_embeddings_df(
            spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
        ),
        tmp_path / "embeddings.parquet",
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    assert (
        collect_tuples(queries.embedding_duplicates(spark, str(tmp_path))) == expected
    )
    assert 20 < sum(not kept for *_, kept in expected) < 60


def test_token_counts(spark, corpus):
    (corpus_dir, rows), tokenizer = corpus, Tokenizer.from_file(
        vocabulary_path("word_bpe_49k.json")
    )
    counts = [
        (
            doc_id,
            text or "",
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text, _ in rows
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in counts
    ]
    assert collect_tuples(queries.token_counts(spark, corpus_dir)) == expected and any(
        row[-1] for row in expected
    )


def test_simhash_duplicates(spark, corpus):
    fingerprints = {doc_id: slow_fingerprint(text) for doc_id, text, _ in corpus[1]}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert (
        collect_tuples(
            queries.simhash_duplicates(spark, corpus[0]),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_language_model_scores(spark, corpus):
    tokens_by_doc = {
        doc_id: [*words(lower_ascii(text)), ""] for doc_id, text, _ in corpus[1]
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert_same_rows(
        collect_tuples(queries.language_model_scores(spark, corpus[0]), *columns),
        expected,
    )


def test_token_round_trips(spark, corpus):
    tokenizer = load_encoding("byte_bpe_50k.tiktoken")
    encoded = [
        (doc_id, text or "", tokenizer.encode_ordinary(text or ""))
        for doc_id, text, _ in corpus[1]
    ]
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert collect_tuples(queries.token_round_trips(spark, corpus[0])) == expected


def test_source_mix(spark, corpus):
    corpus_dir, rows = corpus
    sizes, taken_by_source, capped_sources = Counter(), Counter(), set()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([5, 2, 1])))
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[source] for source in capped_sources
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        targets = {
            source: min(2 * sizes[source], budget_per_weight * weights[source])
            for source in sizes
        }
        capped_sources = {
            source for source in sizes if targets[source] == 2 * sizes[source]
        }
    actual = collect_tuples(
        queries.source_mix(spark, corpus_dir),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    expected = [
        (doc_id, len(words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    for (_, size, *_, n_taken), (*_, source) in zip(actual, rows):
        assert 0 <= n_taken <= 2 * size
        taken_by_source[source] += n_taken
    assert dict(taken_by_source) == pytest.approx(targets, abs=1)
