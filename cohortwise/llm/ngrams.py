"""Sharded indexing and counting of all n-grams in a corpus.

Documents are grouped into blocks, and n-grams are hash-partitioned into shards. Each block deduplicates its n-grams
before requesting their ids, so frequent words and contexts do not skew the shards. An n-gram id encodes its shard and
its slot within that shard. Words are keyed by a 64-bit hash, and longer n-grams by the ids of their context (all words
but the last) and parent (all but the first). Each text is padded with one boundary token at either end.

Message topics, each suffixed with the n-gram order:

- ``slots``, from shard to block: the slots of the n-grams that the block requested, in request order;
- ``counts``, retained by the shard: the frequency of each slot's n-gram in the training texts;
- ``links``, retained by the shard: the context and parent ids of n-grams that occur more than once;
- ``singles``, to the lower-order shards: the number of singleton n-grams that each n-gram is parent and context of.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortwise.llm.components import mix64
from cohortwise.llm.parcels import (
    MESSAGE_SCHEMA,
    Mailbox,
    MessageExchange,
    filter_by_topics,
)
from cohortwise.llm.storage import checkpoint_and_release

SLOT_BITS = 32
_BOUNDARY_TOKEN = b""
_BYTES_PER_DOCUMENT = 32


@dataclass(frozen=True)
class NgramIndex:
    """The token block messages (``blocks``) and the shard messages for each n-gram order from 1 up (``levels``)."""

    post: MessageExchange
    blocks: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def of(
        cls, texts: DataFrame, order: int, block_bytes: int, fan_out: int
    ) -> NgramIndex:
        """Index rows of (id long, training boolean, text binary), with one block and shard per ``block_bytes``."""
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_DOCUMENT)).first()[0]
            or 1
        )
        post = MessageExchange(math.ceil(total_bytes / block_bytes), fan_out)
        block_messages = checkpoint_and_release(
            texts.mapInArrow(
                partial(_build_token_blocks, post=post, block_bytes=block_bytes),
                MESSAGE_SCHEMA,
            )
        )
        index = cls(post, filter_by_topics(block_messages, "documents", "tokens"), [])
        requests = post.relayed(filter_by_topics(block_messages, "asked"))
        for level in range(1, order + 1):
            if level > 1:
                requests = post.exchange(
                    partial(_request_ngram_ids, level=level),
                    index.blocks,
                    *index.slots(),
                )
            index = replace(
                index,
                levels=[
                    *index.levels,
                    checkpoint_and_release(
                        post.exchange(partial(_number, level=level), requests)
                    ),
                ],
            )
        return index

    def slots(self) -> list[DataFrame]:
        """Return the messages that carry n-gram ids back to the blocks, one DataFrame per order."""
        return [
            filter_by_topics(messages, f"slots{level}")
            for level, messages in enumerate(self.levels, 1)
        ]


class TokenBlock:
    """A block's tokens. ``ngrams`` maps each token to the request index of the n-gram that ends at it."""

    def __init__(self, mail: Mailbox) -> None:
        self._mail = mail
        self._shards = mail.post.groups
        self.level = 1
        self.lengths, self.training, self.ids, self.nameless = mail.read("documents", 4)
        (self.ngrams,) = mail.read("tokens", 1)
        self.starts = self.lengths.cumsum() - self.lengths

    def contexts(self) -> np.ndarray:
        """Return each token's preceding n-gram. A leading boundary token is its own context, as if it were repeated."""
        contexts = np.roll(self.ngrams, 1)
        contexts[self.starts] = self.ngrams[self.starts]
        return contexts

    def lengthen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance to the next n-gram order and return its shards, context ids and parent ids, in request order."""
        topic = f"slots{self.level}"
        ids = self._mail.senders(topic) << SLOT_BITS | self._mail.read(topic, 1)[0]
        pairs, ngrams = np.unique(
            self.contexts() * len(ids) + self.ngrams, return_inverse=True
        )
        contexts = ids[pairs // len(ids)]
        parents = ids[pairs % len(ids)]
        shards, sort_order, self.ngrams = _partition_by_shard(
            mix64(mix64(contexts) ^ parents.view(np.uint64)), ngrams, self._shards
        )
        self.level += 1
        return shards, contexts[sort_order], parents[sort_order]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document, excluding the leading boundary token."""
        values = values.copy()
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


def send_to_ngram_shards(
    mail: Mailbox, topic: str, ids: np.ndarray, table: Sequence[np.ndarray]
) -> None:
    """Send entries to their n-grams' shards, prepending the slot as a field. ``ids`` must be in ascending order."""
    mail.send(topic, ids >> SLOT_BITS, [ids & (2**SLOT_BITS - 1), *table])


def index_lower_order_ngrams(
    contexts: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct context and parent ids, and the indices of the contexts and of the parents into them."""
    ids, indices = np.unique(np.concatenate([contexts, parents]), return_inverse=True)
    return ids, *np.split(indices, 2)


def _build_token_blocks(
    batches: Iterator[pa.RecordBatch], post: MessageExchange, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_address = TaskContext.get().partitionId() << SLOT_BITS
    for address, documents in enumerate(
        _group_into_blocks(batches, block_bytes), first_address
    ):
        ids, is_training, hashes = zip(*documents)
        lengths = np.array([len(word_hashes) for word_hashes in hashes])
        is_training = np.array(is_training)
        vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        addresses, sort_order, tokens = _partition_by_shard(
            vocabulary, tokens, post.groups
        )
        mail = Mailbox(post, address)
        mail.keep(
            "documents",
            [
                lengths,
                is_training,
                [doc_id or 0 for doc_id in ids],
                [doc_id is None for doc_id in ids],
            ],
        )
        mail.keep("tokens", [tokens])
        mail.send(
            "asked",
            addresses,
            [
                vocabulary[sort_order].view(np.int64),
                _count_training_ngrams(tokens, lengths, is_training),
            ],
        )
        yield from mail.sent().to_batches()


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[tuple]]:
    documents, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, is_training, text_scalar in zip(
            batch["id"].to_pylist(), batch["training"].to_pylist(), batch["text"]
        ):
            text = text_scalar.as_py()
            words = [_BOUNDARY_TOKEN, *text.lower().split(), _BOUNDARY_TOKEN]
            documents.append(
                (
                    doc_id,
                    is_training,
                    np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
                )
            )
            buffered_bytes += len(text) + _BYTES_PER_DOCUMENT
            if buffered_bytes >= block_bytes:
                yield documents
                documents, buffered_bytes = [], 0
    if documents:
        yield documents


def _partition_by_shard(
    hashes: np.ndarray, ngrams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort distinct n-grams by shard. Return the sorted shards, the sort order, and ``ngrams`` reindexed to match."""
    addresses = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    sort_order = np.argsort(addresses, kind="stable")
    inverse_order = np.empty_like(sort_order)
    inverse_order[sort_order] = np.arange(len(sort_order))
    return addresses[sort_order], sort_order, inverse_order[ngrams]


def _count_training_ngrams(
    ngrams: np.ndarray, lengths: np.ndarray, is_training: np.ndarray
) -> np.ndarray:
    token_mask = is_training.astype(bool).repeat(lengths)
    token_mask[lengths.cumsum() - lengths] = False
    return np.bincount(ngrams[token_mask], minlength=ngrams.max() + 1)


def _request_ngram_ids(mail: Mailbox, level: int) -> None:
    block = TokenBlock(mail)
    while block.level < level:
        addresses, contexts, parents = block.lengthen()
    mail.send(
        "asked",
        addresses,
        [
            contexts,
            parents,
            _count_training_ngrams(block.ngrams, block.lengths, block.training),
        ],
    )


def _number(mail: Mailbox, level: int) -> None:
    if level == 1:
        keys, partial_counts = mail.read("asked", 2)
    else:
        contexts, parents, partial_counts = mail.read("asked", 3)
        ids, contexts, parents = index_lower_order_ngrams(contexts, parents)
        keys = contexts * len(ids) + parents
    keys, slots = np.unique(keys, return_inverse=True)
    counts = np.bincount(slots, partial_counts)
    mail.send(f"slots{level}", mail.senders("asked"), [slots])
    mail.keep(f"counts{level}", [counts])
    if level > 1:
        contexts, parents = np.divmod(keys, len(ids))
        mail.keep(
            f"links{level}", [ids[contexts[counts > 1]], ids[parents[counts > 1]]]
        )
        singleton_counts = np.array(
            [
                np.bincount(indices[counts == 1], minlength=len(ids))
                for indices in (parents, contexts)
            ]
        )
        has_singletons = singleton_counts.any(axis=0)
        send_to_ngram_shards(
            mail,
            f"singles{level - 1}",
            ids[has_singletons],
            singleton_counts[:, has_singletons],
        )
