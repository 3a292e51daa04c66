"""End-to-end tests for the corpus pipeline and the built-in queries."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import pytest

import corpus_pipeline
from cohortwise.llm import queries
from cohortwise.sources.records import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import save, table, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "Subscribe to our made-up newsletter today"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: random_text(doc_id, 30_000 if doc_id == 0 else 60)
        for doc_id in range(40)
    }
    texts = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()]
    texts += [
        (100, clean_texts[2].upper()),
        (101, f"{clean_texts[0]} more"),
        (102, "spam " * 50),
        texts[5],
        (None, random_text(99, 60)),
    ]
    texts += enumerate(EDGE_CASE_TEXTS[:5], 200)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "even" if (doc_id or 0) % 2 == 0 else None,
        }
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMA, *rows))
    outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(docs_df := spark.read.parquet(str(tmp_path / name)))
    cleaned_df, deduplicated_df, mixed_df, encoded_df = outputs

    assert (
        cleaned_df.dtypes == deduplicated_df.dtypes == mixed_df.dtypes == input_dtypes
    )
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(cleaned_df, "doc_id")
    ) == Counter([*clean_texts, 100, 101, 5, None])
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, random_text(99, 60)),
        *clean_texts.items(),
    ]
    word_counts = Counter()
    for source, text, n_chars in collect_tuples(mixed_df, "source", "text", "n_chars"):
        assert n_chars == len(text)
        word_counts[source] += len(words(text))
    assert word_counts == {None: 2 * 1200, "even": 48_600 - 2 * 1200}
    digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_tuples(mixed_df, "doc_id", "text")
    )
    assert Counter(collect_tuples(encoded_df, "doc_id", "decoded_sha256")) == digests
    for token_ids, digest in collect_tuples(encoded_df, "token_ids", "ids_sha256"):
        assert (
            hashlib.sha256(" ".join(map(str, token_ids)).encode()).hexdigest() == digest
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    save(table(spark, SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "source", "columns"),
    [
        (
            queries.embedding_duplicates,
            "embeddings",
            "vec_id long, n_links long, component_id long, kept boolean",
        ),
        (
            queries.simhash_duplicates,
            "documents",
            "doc_id long, fingerprint string, component_id long",
        ),
        (
            queries.source_mix,
            "documents",
            "doc_id long, size long, source_size long, target double, taken long",
        ),
        (
            queries.token_counts,
            "documents",
            "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
        ),
        (
            queries.token_round_trips,
            "documents",
            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256",
        ),
        (
            queries.quality_verdicts,
            "documents",
            "doc_id long, n_words long, word_chars long, n_symbols long",
        ),
        (
            queries.language_model_scores,
            "documents",
            "doc_id long, held_out boolean, n_tokens long, n_known long",
        ),
    ],
)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    spark, small_dir, query, source, columns
):
    result_df = query(spark, small_dir)
    input_df = read_table(spark, small_dir, source)
    assert ", ".join(
        f"{field.name} {field.dataType.typeName()}" for field in result_df.schema
    ).startswith(columns)
    assert [row[:1] for row in collect_tuples(result_df)] == collect_tuples(
        input_df, input_df.columns[0]
    )


def test_main_text_of_sample_pages_matches_article_element(spark, data_dir):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_tuples(
        read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert collect_tuples(queries.extract_main_texts(spark, data_dir)) == expected


def test_finds_license_notices_in_sample_documents(spark, data_dir):
    texts = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id
        for doc_id, text in texts
        if "Released under the MIT License." in text.split("\n")
    }
    matches_df = queries.find_licenses(spark, data_dir).filter("license_id = 'MIT'")
    assert (
        {doc_id for (doc_id,) in collect_tuples(matches_df, "doc_id")}
        == expected
        != set()
    )
