"""Tokenizers that operate on Arrow arrays and expose the bytes of each token.

Texts are encoded with a leading space, as SentencePiece does by default. A word then has the same tokens at the
start of a text as in the middle, so a task needs to encode each distinct word only once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SPACE, _SPACE_MARK = 0x20, "▁"
_MAX_CACHE_BYTES = 2**24
_ENCODE_BATCH_SIZE = 2**6
_WORDS_PER_RUN = 2**5


class Encoder(ABC):
    """Base tokenizer, holding a vocabulary's tokens indexed by id.

    ``splits_at_spaces`` is true if no token spans the end of a word and the following space.
    """

    def __init__(self, tokens: Sequence[bytes], splits_at_spaces: bool) -> None:
        self.token_bytes = pa.array(tokens, pa.large_binary())
        self.splits_at_spaces = splits_at_spaces
        self.token_lengths = pc.binary_length(self.token_bytes)
        self.token_numerals = pa.array(range(len(tokens))).cast(pa.string())

    def encode(self, prefixed_texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of space-prefixed UTF-8 texts. A text that doesn't round-trip gets an empty list."""
        flat_ids, sizes = array("i"), array("i")
        for start in range(0, len(prefixed_texts), _ENCODE_BATCH_SIZE):
            for text_ids in self._ids(
                prefixed_texts[start : start + _ENCODE_BATCH_SIZE]
                .cast(pa.large_string())
                .to_pylist()
            ):
                flat_ids.fromlist(text_ids)
                sizes.append(len(text_ids))
        ids = to_list_array(np.asarray(flat_ids), np.asarray(sizes))
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.token_bytes.take(ids.values)
        )
        is_lossless = pc.equal(
            pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())), prefixed_texts
        )
        return _mask_lists(ids, is_lossless.to_numpy(zero_copy_only=False))

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Like ``encode``, but concatenates many short texts into runs for speed. Requires ``splits_at_spaces``."""
        data, offsets = _get_bytes_and_offsets(words)
        continues_run = _is_word_start(data, offsets[1:-1]) & (
            np.arange(1, len(words)) % _WORDS_PER_RUN > 0
        )
        run_ids = self.encode(
            _cut(data, np.delete(offsets, 1 + np.flatnonzero(continues_run)))
        )
        token_ends = offsets[0] + np.cumsum(
            self.token_lengths.take(run_ids.values).to_numpy()
        )
        if not len(token_ends) or token_ends[-1] != offsets[-1]:
            return self.encode(words)
        return to_list_array(
            run_ids.values, np.diff(token_ends.searchsorted(offsets, "right"))
        )

    @abstractmethod
    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]: ...


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level ``tokenizers`` vocabulary. Special-token strings are encoded as plain text."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(content)
        if not isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError(
                "The tokens of a .json vocabulary have bytes only if it is byte-level."
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        char_to_byte = _byte_level_alphabet()
        pre_tokenizer = tokenizer.pre_tokenizer

        def id_to_bytes(token_id: int) -> bytes:
            token = tokenizer.id_to_token(token_id) or ""
            return (
                token.encode()
                if token_id in added_tokens
                else bytes(map(char_to_byte.get, token))
            )

        uses_regex = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        uses_raw_text = tokenizer.normalizer is None and all(
            token.special for token in added_tokens.values()
        )
        super().__init__(
            list(map(id_to_bytes, range(tokenizer.get_vocab_size()))),
            uses_regex and uses_raw_text,
        )

    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model that adds the leading space itself. ``<0xHH>`` pieces map to raw bytes."""

    def __init__(self, content: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        super().__init__(
            token_bytes,
            not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces),
        )

    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)


def load_encoder(content: bytes) -> Encoder:
    """Load an encoder from the content of a ``.json`` or ``.model`` file."""
    return (
        ByteLevelEncoder(content)
        if content.startswith(b"{")
        else SentencePieceEncoder(content)
    )


class WordCache:
    """Encodes texts with several encoders, reusing each word's token ids from a size-bounded cache."""

    def __init__(
        self, encoders: Sequence[Encoder], remembered_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self.encoders = encoders
        self._remembered_bytes = remembered_bytes
        self._by_word = all(encoder.splits_at_spaces for encoder in encoders)
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each encoder's token ids for the full texts, each prefixed with a space.

        A text gets empty lists if it is empty or fails to round-trip through any encoder.
        """
        prefixed_texts = pc.binary_replace_slice(
            texts.cast(pa.large_binary()), 0, 0, " "
        )
        words, text_offsets = (
            _words(prefixed_texts)
            if self._by_word
            else (prefixed_texts, np.arange(len(prefixed_texts) + 1))
        )
        cache_indices = self._learn(words)
        ids_by_encoder, is_valid = [
            ids.take(cache_indices) for ids in self._ids
        ], pc.binary_length(texts).to_numpy() > 0
        for ids in ids_by_encoder:
            is_valid &= (
                np.minimum.reduceat(
                    pc.list_value_length(ids).to_numpy(), text_offsets[:-1]
                )
                > 0
            )
        return [
            _mask_lists(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values),
                is_valid,
            )
            for ids in ids_by_encoder
        ]

    def _learn(self, words: pa.LargeBinaryArray) -> pa.Array:
        """Encode and cache any uncached words, and return every word's cache index."""
        if self._words.nbytes > self._remembered_bytes:
            self._forget()
        num_cached = len(self._words)
        indexed_words = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words, new_words = (
            indexed_words.dictionary,
            indexed_words.dictionary[num_cached:],
        )
        new_ids = (
            (
                encoder.encode_words(new_words)
                if self._by_word
                else encoder.encode(new_words)
            )
            for encoder in self.encoders
        )
        self._ids = list(map(pa.concat_arrays, zip(self._ids, new_ids)))
        return indexed_words.indices[num_cached:]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), [
            pa.array([], _TOKEN_IDS_TYPE) for _ in self.encoders
        ]


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)], dtype=np.int32), values
    )


def _mask_lists(ids: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    """Replace each list with an empty one where ``keep_mask`` is false."""
    sizes = pc.list_value_length(ids).to_numpy()
    return (
        ids
        if keep_mask.all()
        else to_list_array(
            pc.list_flatten(ids).filter(keep_mask.repeat(sizes)), sizes * keep_mask
        )
    )


def _words(
    prefixed_texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words without copying.

    Also return the index of each text's first word, followed by the total word count.
    """
    data, text_offsets = _get_bytes_and_offsets(prefixed_texts)
    spaces = text_offsets[0] + np.flatnonzero(data[text_offsets[0] :] == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[_is_word_start(data, spaces)]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _cut(data, word_offsets), word_offsets.searchsorted(text_offsets)


def _is_word_start(data: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """Flag single spaces that follow a printable ASCII character or a two-byte character from U+00C0 upwards.

    No tokenizer treats any of those characters as whitespace.
    """
    lead_byte, prev_byte, next_byte = (
        data.take(spaces + shift, mode="clip") for shift in (-2, -1, 1)
    )
    return (((prev_byte > _SPACE) & (prev_byte < 0x7F)) | (lead_byte >= 0xC3)) & (
        next_byte != _SPACE
    )


def _get_bytes_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the underlying data buffer and the offsets of each text's start and the last text's end."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _byte_level_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 characters map to themselves; other bytes follow in order from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
