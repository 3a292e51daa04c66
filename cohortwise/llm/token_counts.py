"""Count BPE tokens using a heap and a linked list, without materializing token IDs."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm.columns import quoted_col, map_texts
from cohortwise.llm.vocabularies import read_vocabulary

_REMEMBERED_COUNTS = 500_000
_MAX_CACHED_KEY_LENGTH = 48
_WORD_BOUNDARY_RE = re.compile(rb"(?<=[!-~])(?=[ \n])")

# SentencePiece encodes a space as U+2581. Each word includes its leading spaces.
_SENTENCEPIECE_WORD_RE = re.compile("▁*[^▁]+|▁+")


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add a token count column using a ``tokenizers`` byte-level BPE file or a SentencePiece BPE ``.model``.

    No special tokens are added, and there is no truncation or padding. As in those libraries, a special token string
    in the text counts as one token for ``tokenizers`` and as plain text for SentencePiece. Null or empty text has no
    tokens, and invalid UTF-8 is treated as U+FFFD. Text length is unlimited, and rank ties merge the leftmost pair first.

    Each input row produces one output row with all its columns and no shuffle, so duplicates are preserved and empty
    input stays empty. An existing column named ``count_column`` is overwritten.
    """
    content = read_vocabulary(documents.sparkSession, tokenizer_file)
    counter_cls = (
        SentencePieceCounter if tokenizer_file.endswith(".model") else TokenCounter
    )
    if counter_cls is TokenCounter:
        _validate_byte_level_bpe(json.loads(content), tokenizer_file)
    else:
        _validate_sentencepiece_model(SentencePieceCounter(content), tokenizer_file)
    return documents.withColumn(
        count_column,
        map_texts(quoted_col(text_column), lambda: counter_cls(content), "long"),
    )


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], float]
) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count. Mutates ``symbols``.

    The heap holds (rank, position) for adjacent pairs. Merges leave stale entries, which are detected by a rank
    mismatch when popped. Runs in O(n log n) for a word of n symbols.
    """
    get_rank, size = ranks.get, len(symbols)
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # Sentinel for both ends of the linked list; it never forms a mergeable pair.
    symbols.append(None)
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        right_pos = next_index[pos]
        left, right = symbols[pos], symbols[right_pos]
        if get_rank((left, right)) != rank:
            continue
        merged = symbols[pos] = left + right
        symbols[right_pos] = None
        prev_pos = prev_index[pos]
        next_pos = next_index[right_pos]
        next_index[pos], prev_index[next_pos] = next_pos, pos
        n_merges += 1
        if (rank := get_rank((symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := get_rank((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, pos))
    return n_merges


class TokenCounter:
    """Byte-level BPE token counter with a per-word cache. Uses the tokenizer file's normalizer and pre-tokenizer."""

    def __init__(self, content: bytes) -> None:
        description = json.loads(content)
        model = description["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_str(
            json.dumps(description | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"].encode() for token in description["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.between_added = re.compile(
            b"|".join(map(re.escape, added_tokens)) or b"(?!)"
        ).split
        self.words = _WORD_BOUNDARY_RE.split if self.cut(" \t\n") else bytes.split
        self.word_counts, self.piece_counts = _BoundedCache(
            self._count_word
        ), _BoundedCache(self._count_piece)

    def __call__(self, text: bytes) -> int:
        segments = self.between_added(text)
        get_count = self.word_counts.__getitem__
        return (
            len(segments)
            - 1
            + sum(sum(map(get_count, self.words(segment))) for segment in segments)
        )

    def _count_word(self, word: bytes) -> int:
        return sum(
            [
                self.piece_counts[piece]
                for piece, _ in self.cut(self.normalize(word.decode(errors="replace")))
            ]
        )

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self.word_end
        return len(piece) - count_merges(symbols, self.ranks)


class SentencePieceCounter:
    """SentencePiece BPE token counter with a per-word cache.

    Pairs are ranked by the score of the merged piece, and unknown characters fall back to bytes.
    """

    def __init__(self, content: bytes) -> None:
        model = self.model = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        )
        self.scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        self.ranks = {
            (piece[:i], piece[i:]): -score
            for piece, score in self.scores.items()
            for i in range(1, len(piece))
            if piece[:i] in self.scores and piece[i:] in self.scores
        }
        self.word_counts = _BoundedCache(self._count_word)

    def __call__(self, text: bytes) -> int:
        words = _SENTENCEPIECE_WORD_RE.findall(
            self.model.normalize(text.decode(errors="replace"))
        )
        return sum(map(self.word_counts.__getitem__, words))

    def _count_word(self, word: str) -> int:
        n_symbols = sum(
            [
                1 if character in self.scores else len(character.encode())
                for character in word
            ]
        )
        return n_symbols - count_merges(list(word), self.ranks)


class _BoundedCache(dict):
    """Memoization cache for short keys. It is cleared when full to bound memory usage."""

    def __init__(self, compute: Callable[[Any], int]) -> None:
        self.compute = compute

    def __missing__(self, key: str | bytes) -> int:
        value = self.compute(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            if len(self) >= _REMEMBERED_COUNTS:
                self.clear()
            self[key] = value
        return value


def _validate_sentencepiece_model(counter: SentencePieceCounter, path: str) -> None:
    """Raise ``ValueError`` if the model has pieces that span words, lacks byte fallback, or is miscounted by BPE merging.

    The library doesn't expose the model type, so the last check compares token counts on the concatenated vocabulary.
    """
    model = counter.model
    vocab_text = "".join(counter.scores)
    is_supported = (
        all(map(_SENTENCEPIECE_WORD_RE.fullmatch, counter.scores))
        and model.is_byte(model.piece_to_id("<0x00>"))
        and counter(vocab_text.encode()) == len(model.encode(vocab_text))
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a plain BPE model with byte fallback whose pieces stay within words."
        )


def _validate_byte_level_bpe(description: dict, path: str) -> None:
    """Raise ``ValueError`` unless the tokenizer's token count is the sum over words of symbols minus merges."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            description[section].get(sequence_key, [description[section]])
            if description.get(section)
            else []
        )

    model = description["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    safe_normalizers = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers
        )
        and all(
            step["type"] == "ByteLevel" or step.get("behavior") == "Removed"
            for step in pre_tokenizers
        )
        and any(
            step["type"] == "Split" or step.get("use_regex", True)
            for step in pre_tokenizers
        )
        and all(
            s["type"] in safe_normalizers or s == collapse_whitespace
            for s in get_steps("normalizer", "normalizers")
        )
        and not any(
            token[flag]
            for token in description["added_tokens"]
            for flag in unsupported_flags
        )
        and not (
            description.get("normalizer")
            and any(token["normalized"] for token in description["added_tokens"])
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer whose tokens stay within words."
        )
