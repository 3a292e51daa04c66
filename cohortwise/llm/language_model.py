"""Score texts with a hierarchical Pitman-Yor n-gram language model (Teh, 2006).

The model uses the Chinese restaurant process representation: each context is a restaurant, and its dishes are the
words that follow it. Every table contributes one customer to the parent restaurant (the context without its first
word), which many restaurants share. The base distribution of the empty context is uniform over the training
vocabulary plus one unknown word.

An n-gram is both a dish and the restaurant of longer n-grams, and its shard (see ``ngrams``) stores the state for
both roles. A Gibbs sweep makes a top-down pass that sends each dish the totals of its restaurant and its parent,
then a bottom-up pass that resamples and reports the table counts. Dishes at one level are resampled in parallel,
each conditioned on the others' previous state, as in distributed Gibbs sampling (Newman, Asuncion, Smyth and
Welling, 2009). Singleton dishes always have one table and are skipped. The corpus is neither pruned nor subsampled.

Message topics, each suffixed with the n-gram length:

- ``dishes`` (shard-local): each slot's count, and the number of singleton n-grams it is the parent and context of;
- ``tables`` (shard-local): table counts of the dishes that occur more than once;
- ``reports`` (from longer n-grams): customers contributed to a dish, and a restaurant's customer and table counts;
- ``offers``: restaurant and parent statistics sent in response to ``reports``;
- ``counts`` and ``seating`` (shard to block): counts and seating statistics of requested n-grams, for all samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import is_true
from cohortwise.llm.columns import quoted_col, text_or_empty
from cohortwise.llm.ngrams import (
    TokenBlock,
    NgramIndex,
    send_to_ngram_shards,
    index_lower_order_ngrams,
)
from cohortwise.llm.parcels import Mailbox, MessageExchange, filter_by_topics
from cohortwise.llm.seating import resample_table_counts
from cohortwise.llm.storage import checkpoint_and_release

# Messages only carry integers, so dish weights are encoded as fixed-point values with this scale.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class PitmanYorModel:
    """Model hyperparameters and Gibbs sampler settings.

    ``discounts`` and ``strengths`` have one entry per n-gram length, unigrams first, which sets the model order.
    The chain starts with one table per dish (Kneser-Ney smoothing), discards ``burn_in`` sweeps and averages the
    next ``samples``. Each task processes the n-grams of ``block_bytes`` of text and needs about 30 times that in
    memory, so scale it with executor memory. With more than ``fan_out`` blocks, messages are routed through relays.
    """

    discounts: Sequence[float] = (0.7, 0.85)
    strengths: Sequence[float] = (10.0, 10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 42
    block_bytes: int = 2**23
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if not 0 < len(self.discounts) == len(self.strengths):
            raise ValueError(
                "Give one discount and one strength for each length of n-gram."
            )
        if not (
            all(0 < discount < 1 for discount in self.discounts)
            and min(self.strengths) > 0
        ):
            raise ValueError(
                "Discounts must lie between 0 and 1, and strengths must be positive."
            )
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "The burn-in can't be negative, and at least one sample is needed."
            )
        if self.block_bytes < 1 or self.fan_out < 2:
            raise ValueError(
                "A block needs at least one byte, and the fan-out must be at least 2."
            )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def opening(self, level: int, table_counts: np.ndarray) -> np.ndarray:
        """Return the new-table weight for restaurants at this n-gram level, given their table counts."""
        return self.strengths[level - 1] + self.discounts[level - 1] * table_counts


def score_documents(
    documents: DataFrame,
    training: Column,
    model: PitmanYorModel = PitmanYorModel(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score all rows.

    Texts are tokenized into words, with A-Z lowercased, plus an end-of-text token. Each output row has the integer
    id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one unigram model), ``score`` (log10 probability under this model, with each token's
    probability averaged over the samples) and ``perplexity``.

    Null text is treated as empty and has only the end token. Long texts are not truncated. Rows where ``training``
    is null are held out. With no training rows, every token is unknown and scores 0. Null and duplicate ids are
    preserved, and duplicate rows are counted each time. Empty input returns an empty result, and other columns are
    ignored. There is no ranking or tie-breaking: identical texts get identical scores. Scores depend only on the
    model and the rows, not on row order or partitioning.
    """
    texts_df = documents.select(
        quoted_col(id_column).cast("long"),
        is_true(training),
        text_or_empty(text_column).cast("binary"),
    )
    index = NgramIndex.of(
        texts_df.toDF("id", "training", "text"),
        model.order,
        model.block_bytes,
        model.fan_out,
    )
    post = index.post
    level_dfs = [
        filter_by_topics(
            messages_df, *_get_level_topics(model, "counts", "links", "singles")
        )
        for messages_df in index.levels
    ]
    ngram_stats_df = checkpoint_and_release(
        post.exchange(partial(_build_dish_tables, model=model), *level_dfs)
    )
    chain = [_run_gibbs_sweep(model, post, ngram_stats_df, None, 0)]
    for sweep in range(1, model.burn_in + model.samples + 1):
        chain = [
            *chain,
            _run_gibbs_sweep(model, post, ngram_stats_df, chain[-1], sweep),
        ][-model.samples :]
    sample_dfs = [
        state.parcels.withColumn("topic", F.concat("topic", F.lit(f"@{i}")))
        for i, state in enumerate(chain)
    ]
    dishes_df = filter_by_topics(ngram_stats_df, *_get_level_topics(model, "dishes"))
    slot_dfs = index.slots()
    seating_df = post.exchange(
        partial(_send_scores_to_blocks, model=model),
        dishes_df,
        *sample_dfs,
        *map(post.returned, slot_dfs),
    )
    scores_df = post.deliver(
        partial(_score_block, model=model, roots=[state.root for state in chain]),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        index.blocks,
        *slot_dfs[:-1],
        seating_df,
    )
    return scores_df.withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    ).withColumnRenamed("id", id_column)


class _RootRestaurant(NamedTuple):
    """Customer and table counts of the empty context, plus the training token count and vocabulary size."""

    customers: int = 0
    tables: int = 0
    tokens: int = 0
    words: int = 0


class _SamplerState(NamedTuple):
    parcels: DataFrame
    root: _RootRestaurant


class _ShardSeating:
    """Customer and table counts for a shard's n-grams of one length, both as dishes and as restaurants."""

    def __init__(
        self, mail: Mailbox, model: PitmanYorModel, level: int, sample_suffix: str = ""
    ) -> None:
        self.counts, singleton_children, singleton_dishes = mail.read(
            f"dishes{level}", 3
        )
        self.repeated = self.counts > 1
        self.reported, *reports = mail.read(f"reports{level}{sample_suffix}", 4)
        child_tables, context_customers, context_tables = (
            np.bincount(self.reported, r, len(self.counts)).astype(np.int64)
            for r in reports
        )
        self.customers = (
            self.counts if level == model.order else singleton_children + child_tables
        )
        self.restaurant_customers = singleton_dishes + context_customers
        self.restaurant_tables = singleton_dishes + context_tables
        self.tables = np.minimum(self.counts, 1)
        if (sampled_tables := mail.read(f"tables{level}{sample_suffix}", 1)).size:
            self.tables[self.repeated] = sampled_tables[0]


class _DishContext:
    """Restaurant and parent statistics for a shard's non-singleton dishes."""

    def __init__(
        self,
        mail: Mailbox,
        model: PitmanYorModel,
        level: int,
        root: _RootRestaurant,
        table_counts: np.ndarray,
    ) -> None:
        self.model = model
        self.level = level
        self.root = root
        self.tables = table_counts
        if level == 1:
            self.restaurant_customers, self.restaurant_tables = (
                np.full(len(table_counts), total) for total in root[:2]
            )
        else:
            _, context_indices, parent_indices = index_lower_order_ngrams(
                *mail.read(f"links{level}", 2)
            )
            lower_order_stats = mail.read(f"offers{level}", 4)
            self.restaurant_customers, self.restaurant_tables = lower_order_stats[
                :2, context_indices
            ]
            self.parent_weight = lower_order_stats[2, parent_indices] / _WEIGHT_SCALE
            self.parent_total = (
                lower_order_stats[3, parent_indices] + model.strengths[level - 2]
            )

    def opening(
        self, dish_indices: np.ndarray | slice, table_counts: np.ndarray
    ) -> np.ndarray:
        """Return the new-table weight, with ``table_counts`` replacing the dishes' current counts in the totals."""
        delta = table_counts - self.tables[dish_indices, None]
        weight = self.model.opening(
            self.level, self.restaurant_tables[dish_indices, None] + delta
        )
        if self.level == 1:
            return weight / (self.root.words + 1)
        parent_weight = np.maximum(
            self.parent_weight[dish_indices, None] + delta,
            1 - self.model.discounts[self.level - 2],
        )
        return weight * parent_weight / (self.parent_total[dish_indices, None] + delta)


def _get_level_topics(model: PitmanYorModel, *prefixes: str) -> list[str]:
    return [
        f"{prefix}{level}" for prefix in prefixes for level in range(1, model.order + 1)
    ]


def _run_gibbs_sweep(
    model: PitmanYorModel,
    post: MessageExchange,
    ngram_stats_df: DataFrame,
    previous_state: _SamplerState | None,
    sweep: int,
) -> _SamplerState:
    """Run one Gibbs sweep as a single Spark job, or initialize the sampler if there is no previous state."""

    def get_level_inputs(level: int, *prefixes: str) -> list[DataFrame]:
        source_dfs = (
            [ngram_stats_df, previous_state.parcels]
            if previous_state
            else [ngram_stats_df]
        )
        return [
            filter_by_topics(
                df, *(f"{prefix}{level}" for prefix in ("dishes", "links", *prefixes))
            )
            for df in source_dfs
        ]

    root = previous_state and previous_state.root
    pending_dfs = []
    for level in range(1, model.order) if previous_state else ():
        send_stats = partial(_send_parent_stats, model=model, level=level, root=root)
        pending_dfs = [
            post.exchange(
                send_stats, *pending_dfs, *get_level_inputs(level, "tables", "reports")
            )
        ]
    for level in range(model.order, 0, -1):
        resample = partial(
            _resample_level, model=model, level=level, root=root, sweep=sweep
        )
        pending_dfs = [
            post.exchange(resample, *pending_dfs, *get_level_inputs(level, "tables"))
        ]
    messages_df = checkpoint_and_release(*pending_dfs)
    schema = ", ".join(f"{name} long" for name in _RootRestaurant._fields)
    totals_df = post.deliver(
        _aggregate_root_counts, schema, filter_by_topics(messages_df, "root")
    )
    return _SamplerState(
        messages_df, _RootRestaurant(*next(iter(totals_df.collect()), ()))
    )


def _build_dish_tables(mail: Mailbox, model: PitmanYorModel) -> None:
    for level in range(1, model.order + 1):
        (counts,), (slots, *singleton_counts) = mail.read(
            f"counts{level}", 1
        ), mail.read(f"singles{level}", 3)
        mail.keep(
            f"dishes{level}",
            [
                counts,
                *(
                    np.bincount(slots, weights, len(counts))
                    for weights in singleton_counts
                ),
            ],
        )
        mail.hold(f"links{level}")


def _send_parent_stats(
    mail: Mailbox, model: PitmanYorModel, level: int, root: _RootRestaurant
) -> None:
    shard = _ShardSeating(mail, model, level)
    context = _DishContext(mail, model, level, root, shard.tables[shard.repeated])
    weight = shard.customers - model.discounts[level - 1] * shard.tables
    total = np.zeros_like(shard.customers)
    weight[shard.repeated] += context.opening(slice(None), context.tables[:, None])[
        :, 0
    ]
    total[shard.repeated] = context.restaurant_customers
    stats = (
        shard.restaurant_customers,
        shard.restaurant_tables,
        np.rint(weight * _WEIGHT_SCALE),
        total,
    )
    mail.send(
        f"offers{level + 1}",
        mail.senders(f"reports{level}"),
        [field[shard.reported] for field in stats],
    )
    mail.hold(*_get_level_topics(model, "offers"))


def _resample_level(
    mail: Mailbox,
    model: PitmanYorModel,
    level: int,
    root: _RootRestaurant | None,
    sweep: int,
) -> None:
    shard = _ShardSeating(mail, model, level)
    customer_counts = shard.customers[shard.repeated]
    table_counts = shard.tables[shard.repeated]
    if root:
        rng = np.random.default_rng([model.seed, sweep, level, mail.address])
        new_table_weight = _DishContext(mail, model, level, root, table_counts).opening
        table_counts = resample_table_counts(
            customer_counts,
            table_counts,
            model.discounts[level - 1],
            new_table_weight,
            rng,
        )
    mail.keep(f"tables{level}", [table_counts])
    if level == 1:
        shard.tables[shard.repeated] = table_counts
        totals = _RootRestaurant(
            shard.customers.sum(),
            shard.tables.sum(),
            shard.counts.sum(),
            np.count_nonzero(shard.counts),
        )
        mail.send("root", np.zeros(1), np.array(totals)[:, None])
    else:
        ngram_ids, context_indices, parent_indices = index_lower_order_ngrams(
            *mail.read(f"links{level}", 2)
        )
        aggregations = (
            (parent_indices, table_counts),
            (context_indices, customer_counts),
            (context_indices, table_counts),
        )
        send_to_ngram_shards(
            mail,
            f"reports{level - 1}",
            ngram_ids,
            [np.bincount(*pair, len(ngram_ids)) for pair in aggregations],
        )
    mail.hold(
        *_get_level_topics(model, "offers")[: level - 1],
        *_get_level_topics(model, "tables")[level:],
        *_get_level_topics(model, "reports"),
    )


def _aggregate_root_counts(mail: Mailbox) -> pa.Table:
    return pa.table(
        dict(
            zip(
                _RootRestaurant._fields,
                mail.read("root", len(_RootRestaurant._fields)).sum(
                    axis=1, keepdims=True
                ),
            )
        )
    )


def _send_scores_to_blocks(mail: Mailbox, model: PitmanYorModel) -> None:
    for level in range(1, model.order + 1):
        block_addresses, (slots,) = mail.senders(f"slots{level}"), mail.read(
            f"slots{level}", 1
        )
        samples = [
            _ShardSeating(mail, model, level, f"@{i}") for i in range(model.samples)
        ]
        mail.send(f"counts{level}", block_addresses, [samples[0].counts[slots]])
        if level == model.order:
            # The mean probability is linear in the highest-order table counts, so only their sum is needed.
            mail.send(
                f"seating{level}",
                block_addresses,
                [sum(s.counts - s.tables for s in samples)[slots]],
            )
        else:
            fields = np.array(
                [
                    (s.customers, s.tables, s.restaurant_customers, s.restaurant_tables)
                    for s in samples
                ]
            )
            # XOR delta encoding: consecutive samples share most of their bits, so the deltas compress well.
            fields[1:] = fields[1:] ^ fields[:-1]
            mail.send(
                f"seating{level}", block_addresses, np.concatenate(fields)[:, slots]
            )


def _score_block(
    mail: Mailbox, model: PitmanYorModel, roots: Sequence[_RootRestaurant]
) -> pa.Table:
    block = TokenBlock(mail)
    train_tokens = roots[0].tokens
    vocab_size = roots[0].words
    unigram_counts = mail.read("counts1", 1)[0][block.ngrams]
    probabilities = np.full((len(roots), len(unigram_counts)), 1 / (vocab_size + 1))
    context_stats = np.array([root[:2] for root in roots])[:, :, None]
    context_indices = 0
    for level, (discount, strength) in enumerate(
        zip(model.discounts, model.strengths), 1
    ):
        if level > 1:
            context_indices = block.contexts()
            block.lengthen()
        if level == model.order:
            (ngram_counts,), (excess_customer_sums,) = mail.read(
                f"counts{level}", 1
            ), mail.read(f"seating{level}", 1)
            seating = [
                (ngram_counts, ngram_counts - excess_customer_sums / len(roots))
            ] * len(roots)
        else:
            seating = np.bitwise_xor.accumulate(
                mail.read(f"seating{level}", 4 * len(roots)).reshape(len(roots), 4, -1)
            )
        for (
            probability,
            (customer_counts, table_counts, *_),
            (context_customers, context_tables),
        ) in zip(probabilities, seating, context_stats):
            probability *= model.opening(level, context_tables)[context_indices]
            probability += (customer_counts - discount * table_counts)[block.ngrams]
            probability /= (strength + context_customers)[context_indices]
        context_stats = [sample[2:] for sample in seating]
    return pa.table(
        {
            "id": pa.array(block.ids, mask=block.nameless == 1),
            "held_out": block.training == 0,
            "n_tokens": block.lengths - 1,
            "n_known": block.totals(np.minimum(unigram_counts, 1)),
            "train_tokens": np.full(len(block.ids), train_tokens),
            "base_score": block.totals(
                np.log10((unigram_counts + 1) / (train_tokens + vocab_size + 1))
            ),
            "score": block.totals(np.log10(probabilities.mean(axis=0))),
        }
    )
