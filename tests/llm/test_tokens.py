"""Test token counts and byte-level encoding against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import json
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm import token_counts
from cohortwise.llm.byte_pairs import decode_tokens, encode_texts
from cohortwise.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_merges,
    count_tokens,
)
from cohortwise.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    split_into_segments,
    vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table, collect_tuples

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "́",
    "a",
    "Σ",
    "İ",
    "7",
    ".",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3),
    max_size=25,
).map("".join)
LONG_TEXTS = [random_text(1, 60_000), "ab" * 20_000, "日本語" * 10_000]


def load_encoding(name):
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return load_encoding("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counters(request):
    path = vocabulary_path(request.param)
    return TokenCounter(Path(path).read_bytes()), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def piece_counters():
    path = vocabulary_path("piece_bpe_32k.model")
    return SentencePieceCounter(Path(path).read_bytes()), SentencePieceProcessor(
        model_file=path
    )


def test_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_token_counts_match_reference(counters, text):
    counter, tokenizer = counters
    assert counter(text.encode()) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_cache_eviction_preserves_token_counts(counters, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_COUNTS", 10)
    counter, tokenizer = counters
    assert counter(random_text(5, 500).encode()) == len(
        tokenizer.encode(random_text(5, 500), add_special_tokens=False)
    )
    assert len(counter.word_counts) <= 10


def test_counts_tokens_in_edge_case_rows(spark):
    path = vocabulary_path("word_bpe_49k.json")
    rows = make_document_rows([*LONG_TEXTS, *EDGE_CASE_TEXTS])
    tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)), path)
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(counts_df, "doc_id", "n_tokens"), expected)
    assert count_tokens(documents(spark, []), path).isEmpty()


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.text(" ▁", max_size=40), TEXTS)
def test_sentencepiece_counts_match_reference(piece_counters, prefix, spaces, suffix):
    (counter, tokenizer), text = piece_counters, prefix + spaces + suffix
    assert counter(text.encode()) == len(tokenizer.encode(text))


def test_counts_sentencepiece_tokens_in_edge_case_rows(spark, piece_counters):
    rows = make_document_rows(
        [*LONG_TEXTS, " " * 5000, "<s><unk><0x41></s>", *EDGE_CASE_TEXTS]
    )
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary_path("piece_bpe_32k.model"),
    )
    expected = [
        (doc_id, len(piece_counters[1].encode(text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(counts_df, "doc_id", "n_tokens"), expected)


def test_rejects_unigram_model(spark, tmp_path):
    # Build a synthetic model by appending protobuf bytes that override the model type with "unigram".
    unigram_model = (
        Path(vocabulary_path("piece_bpe_32k.model")).read_bytes() + b"\x12\x02\x18\x01"
    )
    (tmp_path / "other.model").write_bytes(unigram_model)
    with pytest.raises(ValueError, match="not a plain BPE model"):
        count_tokens(documents(spark, []), str(tmp_path / "other.model"))


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_segmentation_preserves_tokens(encoding, text, length):
    tokens = [
        token
        for segment in split_into_segments(text, length)
        for token in encoding.encode_ordinary(segment)
    ]
    assert tokens == encoding.encode_ordinary(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    path = vocabulary_path(name)
    tokenizer = load_encoding(name)
    rows = make_document_rows([*LONG_TEXTS, *EDGE_CASE_TEXTS])
    decoded_df = decode_tokens(
        encode_texts(with_conflicting_columns(documents(spark, rows)), path), path
    )
    expected = [
        (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_tuples(decoded_df, "doc_id", "token_ids", "decoded"), expected
    )
    assert decode_tokens(encode_texts(documents(spark, []), path), path).isEmpty()


def test_round_trips_whitespace_run_too_long_for_tiktoken(spark, encoding):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    text = "start" + " " * 1_200_000 + "end"
    [row] = decode_tokens(
        encode_texts(documents(spark, [(1, text)]), path), path
    ).collect()
    start, space, end = encoding.encode_ordinary("start  end")
    assert row["decoded"] == text.encode() and row["token_ids"] == [
        start,
        *[space] * 1_199_999,
        end,
    ]


def test_token_ids_match_tiktoken_for_long_texts_without_boundaries(spark, encoding):
    code_points = [
        code_point
        for code_point in range(0x80, 0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["日，" * count + "\u0558's" for count in (1000, 140_000)] + [
        "'s".join(map(chr, code_points))
    ]
    encoded_df = encode_texts(
        documents(spark, list(enumerate(texts))),
        vocabulary_path("byte_bpe_50k.tiktoken"),
    )
    assert [
        ids == encoding.encode_ordinary(text)
        for _, text, _, ids in collect_tuples(encoded_df)
    ] == [True] * 3


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(spark, encoding):
    partial_char_ids = encoding.encode_ordinary("\U0001f4d8")[:1]
    cases = [partial_char_ids, [], None, [None], [-1], [60_000]]
    df = table(
        spark,
        "id int, token_ids array<int>",
        *({"id": i, "token_ids": ids} for i, ids in enumerate(cases)),
    )
    decoded = collect_tuples(
        decode_tokens(df, vocabulary_path("byte_bpe_50k.tiktoken")), "id", "decoded"
    )
    assert [value for _, value in decoded] == [b"\xf0\x9f", b"", None, None, None, None]
