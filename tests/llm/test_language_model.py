"""Tests for the Pitman-Yor language model, checked against exact calculations and a sequential Gibbs sampler."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm.language_model import PitmanYorModel, score_documents
from cohortwise.llm.seating import log_stirling, resample_table_counts
from cohortwise.llm.table_counts import log_scaled_stirling, run_table_count_mcmc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_document_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples

TRIGRAM_CONFIG = PitmanYorModel(
    (0.5, 0.6, 0.7), (1.0, 2.0, 3.0), burn_in=2, samples=3, block_bytes=6000
)


class ReferencePitmanYor:
    """Reference implementation of the paper's Chinese restaurant process, tracking the customer count of every table."""

    def __init__(self, model, vocab_size):
        self.model = model
        self.base = 1 / (vocab_size + 1)
        self.chance = random.Random(0)
        self.tables = defaultdict(list)
        self.seated = Counter()
        self.opened = Counter()

    def opening(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else self.base
        return self.model.opening(len(ngram), self.opened[ngram[:-1]]) * backoff_prob

    def probability(self, ngram):
        discounted_count = sum(
            size - self.model.discounts[len(ngram) - 1] for size in self.tables[ngram]
        )
        return (discounted_count + self.opening(ngram)) / (
            self.model.strengths[len(ngram) - 1] + self.seated[ngram[:-1]]
        )

    def add(self, ngram):
        tables = self.tables[ngram]
        weights = [
            *(size - self.model.discounts[len(ngram) - 1] for size in tables),
            self.opening(ngram),
        ]
        [table_index] = self.chance.choices(range(len(weights)), weights)
        if table_index == len(tables):
            tables.append(0)
            self.opened[ngram[:-1]] += 1
            if len(ngram) > 1:
                self.add(ngram[1:])
        tables[table_index] += 1
        self.seated[ngram[:-1]] += 1

    def remove(self, ngram):
        tables = self.tables[ngram]
        [table_index] = self.chance.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        self.seated[ngram[:-1]] -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.opened[ngram[:-1]] -= 1
            if len(ngram) > 1:
                self.remove(ngram[1:])


def extract_ngrams(text, order):
    tokens = [""] * (order - 1) + words(lower_ascii(text)) + [""]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def generate_markov_text(seed):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(rng.randint(0, 60)):
        next_id = (3 * word_ids[-1] + word_ids[-2] % 2 + 1) % 25
        word_ids.append(next_id if rng.random() < 0.7 else int(rng.paretovariate(0.6)))
    return " ".join(f"w{word_id}" for word_id in word_ids[2:])


def table_count_distribution(customers, discount, weight):
    log_weights = log_stirling(customers, discount)[customers, 1:] + math.log(
        weight
    ) * np.arange(customers)
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_stirling_numbers_sum_seating_arrangement_weights():
    # Four customers can be split across two tables in four ways as 3 + 1 and three ways as 2 + 2.
    assert math.exp(log_stirling(4, 0.25)[4, 2]) == pytest.approx(
        4 * 0.75 * 1.75 + 3 * 0.75**2
    )


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(2, 0.3), (7, 2.0), (300, 20.0), (2000, 40.0), (2000, 3000.0)],
)
def test_resampled_table_counts_match_exact_distribution(customers, weight):
    pmf = table_count_distribution(customers, 0.8, weight)
    table_counts = np.arange(1, customers + 1)
    customer_counts = np.full(20_000, customers)
    samples = resample_table_counts(
        customer_counts,
        customer_counts,
        0.8,
        lambda indices, n_tables: weight + 0 * indices[:, None] * n_tables,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.02)
    assert samples.var() == pytest.approx(
        pmf @ table_counts**2 - (pmf @ table_counts) ** 2, rel=0.15
    )


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.8, 0.95])
def test_stirling_integral_matches_recurrence(discount):
    for customers in (513, 2000):
        actual = log_scaled_stirling(
            np.full(customers, customers), np.arange(1, customers + 1), discount
        )
        assert actual + math.lgamma(customers + 1) == pytest.approx(
            log_stirling(customers, discount)[-1, 1:], abs=1e-8
        )
    c = 10**9
    t = np.array([2, 30, 10**4, 10**7, 5 * 10**8, 10**9 - 3])
    cases = (c + 1, t), (c, t - 1), (c, t)
    log_total, log_new_table, log_existing_table = (
        log_scaled_stirling(np.full(6, n_customers), n_tables, discount)
        for n_customers, n_tables in cases
    )
    assert log_total + math.log(c + 1) == pytest.approx(
        np.logaddexp(log_new_table, log_existing_table + np.log(c - discount * t)),
        abs=1e-3,
    )


@pytest.mark.parametrize("strength", [0.5, 60, 10**6])
def test_mcmc_preserves_exact_distribution_for_large_counts_with_table_dependent_weights(
    strength,
):
    def new_table_weight(indices, n_tables):
        return strength + 0.5 * n_tables + 0 * indices[:, None]

    log_weights = log_stirling(600, 0.8)[600, 1:] + np.append(
        0, np.log(strength + 0.5 * np.arange(1, 600)).cumsum()
    )
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    rng = np.random.default_rng(0)
    initial_counts = 1 + rng.choice(600, 8000, p=pmf)
    updated_counts = run_table_count_mcmc(
        np.arange(8000), np.full(8000, 600), initial_counts, 0.8, new_table_weight, rng
    )
    assert (
        np.abs(
            np.bincount(updated_counts, minlength=601)[1:].cumsum() / 8000
            - pmf.cumsum()
        ).max()
        < 0.015
    )
    assert np.corrcoef(initial_counts, updated_counts)[0, 1] < 0.5


def test_scores_match_sequential_sampler_and_beat_unigram_baseline(spark):
    texts = [generate_markov_text(seed) for seed in range(260)]
    train_ngrams = [ngram for text in texts[:200] for ngram in extract_ngrams(text, 3)]
    reference = ReferencePitmanYor(
        TRIGRAM_CONFIG, len({ngram[-1] for ngram in train_ngrams})
    )
    for ngram in train_ngrams:
        reference.add(ngram)
    held_out_ngrams = [
        ngram for text in texts[200:] for ngram in extract_ngrams(text, 3)
    ]
    samples = []
    for _ in range(30):
        for ngram in train_ngrams:
            reference.remove(ngram)
            reference.add(ngram)
        samples.append(list(map(reference.probability, held_out_ngrams)))

    scores_df = score_documents(
        documents(spark, list(enumerate(texts))), F.col("doc_id") < 200, TRIGRAM_CONFIG
    )
    score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score == pytest.approx(
        np.log10(np.mean(samples[20:], axis=0)).sum(), rel=0.005
    )
    assert score > 0.7 * base_score


def test_trigram_scores_are_independent_of_fan_out(spark):
    docs_df = documents(
        spark, [(seed, generate_markov_text(seed)) for seed in range(140)]
    )
    models = (
        replace(TRIGRAM_CONFIG, burn_in=0, samples=1, fan_out=fan_out)
        for fan_out in (2, 100)
    )
    assert_same_rows(
        *(
            collect_tuples(score_documents(docs_df, F.col("doc_id") < 100, model))
            for model in models
        )
    )


def test_model_reduces_to_kneser_ney_without_repeated_ngrams(spark):
    model = PitmanYorModel((0.5, 0.25), (1.0, 2.0), burn_in=0, samples=1)
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, "A z")]), F.col("doc_id") == 1, model
    )
    p_unknown_word = (1 + 0.5 * 3) / 4 / (1 + 3)
    p_known_word = 0.5 / (1 + 3) + p_unknown_word
    p_seen_bigram = (0.75 + 2.25 * p_known_word) / 3
    p_unseen_bigram = 2.25 * p_unknown_word / 3
    probabilities = {
        1: p_seen_bigram**3,
        2: p_seen_bigram * p_unseen_bigram * p_known_word,
    }
    expected = [
        (doc_id, math.log10(probability), probability ** (-1 / 3))
        for doc_id, probability in probabilities.items()
    ]
    assert_same_rows(
        collect_tuples(scores_df, "doc_id", "score", "perplexity"), expected
    )


def test_edge_case_rows_have_exact_counts_and_stable_scores_across_partitioning_and_fan_out(
    spark,
):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, random_text(1, 100_000), *EDGE_CASE_TEXTS]
    )
    model = PitmanYorModel(burn_in=0, samples=2, block_bytes=10**5)
    input_df = with_conflicting_columns(documents(spark, rows))
    is_training = F.col("doc_id") % 3 != 0
    tokenized_docs = [[word for (word,) in extract_ngrams(text, 1)] for _, text in rows]
    counts = Counter(
        word
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id and doc_id % 3
        for word in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1))
            for word in tokens
        )
        expected.append(
            (
                doc_id,
                not (doc_id and doc_id % 3),
                len(tokens),
                sum(word in counts for word in tokens),
                total,
                base_score,
            )
        )
    scores = collect_tuples(score_documents(input_df, is_training, model))
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row[6] < 0 for row in scores)
    reordered_df = documents(spark, rows[::-1]).repartition(3)
    assert_same_rows(
        collect_tuples(
            score_documents(reordered_df, is_training, replace(model, fan_out=2))
        ),
        scores,
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = PitmanYorModel(burn_in=0, samples=1)
    untrained_scores_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), model
    )
    assert collect_tuples(untrained_scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), F.lit(True), model).isEmpty()
