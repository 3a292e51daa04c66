"""Mix data sources to target weights, with an exact token budget per source.

Each document gets a pseudorandom sort key by hashing. A source contributes as many full epochs as fit its budget,
then documents in key order until the budget is exhausted. The document at the cutoff is truncated.

Edge cases are handled consistently throughout this module:

- Null or empty text has size 0 and is never selected. Long texts are counted in full.
- A null source is treated as a regular source. Sources without a positive weight contribute nothing.
- Ids may be null or duplicated, and every row is counted. Rows with the same id and text share a key. If the cutoff
  falls on that key, the remaining budget is split evenly between them, rounded down.
- If the sources can't fill the budget within the epoch limit, each contributes its maximum.
- Results depend only on the seed and the rows, not on row order or partitioning.
- Empty input returns an empty result, and other columns have no effect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import once, null_to_zero
from cohortwise.llm.columns import (
    SPACE_PATTERN,
    WORD_PATTERN,
    quoted_col,
    unique_column_name,
    text_or_empty,
)
from cohortwise.llm.prefix_sums import with_prefix_sum
from cohortwise.llm.storage import checkpoint_and_release
from cohortwise.session import broadcast_if_small


@dataclass(frozen=True)
class CorpusMixer:
    """Build mixes of a corpus from cached token counts. Tokens are words unless ``size_column`` provides the counts."""

    documents: DataFrame
    seed: int = 42
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    size_column: str | None = None

    @cached_property
    def total_size(self) -> int:
        """The total token count across all documents."""
        return self._sources.agg(null_to_zero(F.sum("source_size"))).first()[0]

    def repeating_weights(self, pattern: Sequence[float]) -> DataFrame:
        """Assign weights by cycling through ``pattern`` over the sorted sources, with nulls last."""
        sources_df = self._sources.select(
            "pool.source", F.isnull("pool.source").alias("last"), F.lit(0).alias("all")
        )
        ranked_df = with_prefix_sum(
            sources_df, "rank", F.lit(1), "all", ["last", "source"]
        )
        weights = F.lit([float(weight) for weight in pattern])
        return ranked_df.select(
            "source", weights[F.col("rank") % len(pattern)].alias("weight")
        )

    def targets(
        self, weights: DataFrame, budget: float, max_epochs: float
    ) -> DataFrame:
        """Allocate ``budget`` tokens by ``weights`` (source, weight), returning source, source_size and target.

        Each target is capped at ``max_epochs`` times the source size. Any excess is redistributed to other sources.
        """
        if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
            raise ValueError(
                "The budget must be finite and not negative, and the epochs finite and positive."
            )
        weight = F.col("weight")
        token_cap = F.col("source_size") * float(max_epochs)
        valid_weights_df = weights.filter((weight > 0) & (weight < math.inf))
        source_weights_df = valid_weights_df.groupBy(
            F.struct("source").alias("pool")
        ).agg(F.sum(weight).cast("double").alias("weight"))
        sources_df = checkpoint_and_release(
            self._sources.join(source_weights_df, "pool", "left").withColumn(
                "weight", null_to_zero(weight)
            )
        )
        tokens_per_weight = 0.0
        while True:
            is_capped = weight * tokens_per_weight >= token_cap
            totals_df = sources_df.agg(
                null_to_zero(F.sum(F.when(is_capped, token_cap))),
                F.sum(F.when(~is_capped, weight)),
            )
            capped_tokens, uncapped_weight = totals_df.first()
            if (
                not uncapped_weight
                or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
            ):
                break
            tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        target = F.least(weight * tokens_per_weight, token_cap)
        return sources_df.select("pool.source", "source_size", target.alias("target"))

    def plan(self, targets: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target`` and tokens ``taken`` across all epochs."""
        key, size, cutoff = map(F.col, ("key", "size", "cut"))
        tokens_taken = (
            _count_full_epochs(key, cutoff) * size
            + _partial_epoch_tokens(key, size, cutoff)
        ).alias("taken")
        joined_df = self._rows.join(
            self._cuts(targets), F.col("pool") == F.col("cut.pool")
        )
        return joined_df.select(
            F.col("id").alias(self.id_column),
            "size",
            "cut.source_size",
            "cut.target",
            tokens_taken,
        )

    def mix(self, targets: DataFrame) -> DataFrame:
        """Return the selected documents with all columns, once per epoch. Texts are truncated at a word boundary.

        Each row's key is compared with its source's cutoff, which avoids sorting the texts or joining them by id.
        """
        if self.size_column:
            raise ValueError(
                "Texts can only be cut by words. Apply plan() to the token sequences instead."
            )
        temp_columns = [
            unique_column_name(self.documents, prefix)
            for prefix in ("_cut", "_key", "_epoch")
        ]
        (cutoff, key, epoch), text = map(F.col, temp_columns), quoted_col(
            self.text_column
        )
        full_epochs = _count_full_epochs(key, cutoff)
        partial_tokens = _partial_epoch_tokens(key, self._size, cutoff)
        num_epochs = full_epochs + (partial_tokens > 0).cast("int")
        return (
            self.documents.filter(text.rlike(WORD_PATTERN))
            .join(
                self._cuts(targets).toDF(temp_columns[0]), self._pool == cutoff["pool"]
            )
            .withColumn(temp_columns[1], once(self._key))
            .withColumn(
                temp_columns[2],
                F.explode(F.when(num_epochs > 0, F.sequence(F.lit(1), num_epochs))),
            )
            .withColumn(
                self.text_column,
                F.when(
                    epoch > full_epochs, _truncate_to_words(text, partial_tokens)
                ).otherwise(text),
            )
            .drop(*temp_columns)
        )

    @property
    def _key(self) -> Column:
        return F.xxhash64(
            F.lit(self.seed),
            quoted_col(self.id_column),
            text_or_empty(self.text_column),
        )

    @property
    def _pool(self) -> Column:
        """The source wrapped in a struct, for use as a null-safe join key."""
        return F.struct(quoted_col(self.source_column).alias("source"))

    @property
    def _size(self) -> Column:
        size = (
            quoted_col(self.size_column)
            if self.size_column
            else F.regexp_count(quoted_col(self.text_column), F.lit(WORD_PATTERN))
        )
        return F.greatest(size.cast("long"), F.lit(0))

    @cached_property
    def _rows(self) -> DataFrame:
        sizes_df = self.documents.select(
            quoted_col(self.id_column), self._pool, self._key, self._size
        )
        return checkpoint_and_release(sizes_df.toDF("id", "pool", "key", "size"))

    @cached_property
    def _sources(self) -> DataFrame:
        return checkpoint_and_release(
            self._rows.groupBy("pool").agg(F.sum("size").alias("source_size"))
        )

    def _cuts(self, targets: DataFrame) -> DataFrame:
        """Return one ``cut`` struct per source with its full ``epochs`` and the cutoff ``key`` of the partial epoch.

        ``tokens`` is the total size of the rows with that key, and ``room`` is the budget remaining for them.
        """
        budget = F.round("target").cast("long")
        source_size = F.greatest("source_size", F.lit(1))
        budgets_df = targets.select(
            F.struct("source").alias("pool"),
            "source_size",
            "target",
            F.call_function("div", budget, source_size).alias("epochs"),
            (budget % source_size).alias("rest"),
        )
        budgets_df = broadcast_if_small(budgets_df)
        tokens_per_key_df = self._rows.groupBy("pool", "key").agg(
            F.sum("size").alias("tokens")
        )
        cutoffs_df = (
            with_prefix_sum(
                tokens_per_key_df, "before", F.col("tokens"), "pool", ["key"]
            )
            .join(budgets_df, "pool")
            .select(
                "pool", "key", "tokens", (F.col("rest") - F.col("before")).alias("room")
            )
            .filter("0 <= room AND room < tokens")
        )
        return broadcast_if_small(
            cutoffs_df.join(budgets_df, "pool", "right").select(
                F.struct("*").alias("cut")
            )
        )


def _count_full_epochs(key: Column, cutoff: Column) -> Column:
    return cutoff["epochs"] + F.when(key < cutoff["key"], 1).otherwise(0)


def _partial_epoch_tokens(key: Column, size: Column, cutoff: Column) -> Column:
    """Return the tokens allocated to a row at the cutoff key, or 0. ``size`` is only evaluated for rows at the cutoff."""
    return F.when(
        key == cutoff["key"],
        F.call_function("div", size * cutoff["room"], cutoff["tokens"]),
    ).otherwise(0)


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate the text to its first ``num_words`` words."""
    words_with_whitespace = F.split(
        text, f"(?<!^)(?<!{SPACE_PATTERN})(?={SPACE_PATTERN})"
    )
    return F.array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")
