"""Parallel reads of files with multiline records, such as a large JSON array or CSV, across their input splits.

Spark's built-in readers process such a file in a single task. This module splits it at arbitrary offsets with the text
reader and makes two passes: one to summarize each split, and one to extract and parse the records. Only the summaries
are collected, and only records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.columns import once
from cohortwise.session import materialize, session_settings
from cohortwise.sources.record_bounds import Block, ParserState, Syntax

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

Split = tuple[str, int]


def read_in_splits(
    spark: SparkSession,
    paths: Sequence[str],
    syntax: Syntax,
    parse: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per record: its ``file``, its 1-based ``position`` in that file, and the parsed ``record``.

    Uses Spark's input splits of at most ``spark.sql.files.maxPartitionBytes``; the result doesn't depend on them.
    Files are read eagerly and checkpointed to the shared directory. A file that ends mid-record raises an error.
    """
    segments_df = spark.read.text(list(paths), lineSep=syntax.separator).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), blocks in _splits(batches, syntax):
            yield pa.record_batch(
                {
                    "file": [file],
                    "split": [split],
                    "summary": [json.dumps(syntax.summarize(blocks))],
                }
            )

    def extract_split_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, blocks in _splits(batches, syntax):
            *state, record_count = start_states.value[split]
            yield from _extract_records(
                split, blocks, syntax, ParserState(*state), record_count
            )

    # Pin the split count. Otherwise it depends on the number of executors, which may change between the two passes.
    pinned_settings = {
        _MIN_PARTITIONS_KEY: spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(
        spark, pinned_settings | {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    ):
        summaries = segments_df.mapInArrow(
            summarize_splits, "file string, split bigint, summary string"
        ).collect()
        start_states = spark.sparkContext.broadcast(
            _compute_split_start_states(sorted(summaries), syntax)
        )
        raw_records_df = segments_df.mapInArrow(
            extract_split_records,
            "file string, split bigint, position bigint, whole boolean, text binary",
        )
        text = F.col("text").cast("string")
        is_complete = F.col("whole")
        parsed_df = raw_records_df.withColumn(
            "record", once(F.when(is_complete, parse(text)))
        ).withColumn("text", F.when(~is_complete, text))
        try:
            materialized_df = materialize(parsed_df)
        finally:
            start_states.destroy()

    ordered_fragments = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
    reassembled_df = (
        materialized_df.filter(~is_complete)
        .groupBy("file", "position")
        .agg(F.array_join(ordered_fragments, "").alias("text"))
    )
    cross_split_df = materialize(
        reassembled_df.select(
            "file", "position", once(parse(F.col("text"))).alias("record")
        )
    )
    return (
        materialized_df.filter(is_complete)
        .select(cross_split_df.columns)
        .union(cross_split_df)
    )


def _compute_split_start_states(
    summaries: Sequence[tuple], syntax: Syntax
) -> dict[Split, tuple]:
    """Map each split to its initial parser state, followed by the record count of its file."""
    states = {}
    for file, file_summaries in groupby(summaries, itemgetter(0)):
        _, splits, json_summaries = zip(*file_summaries)
        try:
            *start_states, end_state = syntax.follow(map(json.loads, json_summaries))
        except ValueError as error:
            raise ValueError(f"{unquote(file)} is invalid: {error}.") from None
        states |= {
            (file, split): (*state, end_state.record)
            for split, state in zip(splits, start_states)
        }
    return states


def _splits(
    batches: Iterator[pa.RecordBatch], syntax: Syntax
) -> Iterator[tuple[Split, Iterator[Block]]]:
    """Group a task's batches by split, yielding each split's blocks with the separators restored."""

    def slice_by_split() -> Iterator[tuple[Split, pa.Array]]:
        for files, splits, segments in (batch.columns for batch in batches):
            is_new_split = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(splits[1:], splits[:-1]),
            )
            for start, end in pairwise(
                [0, *(1 + np.flatnonzero(is_new_split)).tolist(), len(segments)]
            ):
                yield (files[start].as_py(), splits[start].as_py()), segments[start:end]

    def build_blocks(
        split: Split, slices: Iterable[tuple[Split, pa.Array]]
    ) -> Iterator[Block]:
        for index, (_, segments) in enumerate(slices):
            prefixed = pc.binary_replace_slice(segments, 0, 0, syntax.separator)
            end_offsets = np.cumsum(pc.binary_length(prefixed).to_numpy())
            skip_bytes = int(split[1] == index == 0 and not syntax.leads_the_file)
            yield Block(
                segments,
                np.frombuffer(prefixed.buffers()[2], np.uint8)[
                    skip_bytes : end_offsets[-1]
                ],
                np.append(0, end_offsets[:-1]),
            )

    return (
        (split, build_blocks(split, slices))
        for split, slices in groupby(slice_by_split(), itemgetter(0))
    )


def _extract_records(
    split: Split,
    blocks: Iterator[Block],
    syntax: Syntax,
    state: ParserState,
    record_count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a split's raw records. The first and last may extend into other splits, so they are not marked ``whole``."""
    first_position = state.record
    partial_record = bytearray()

    def build_batch(
        start_position: int, texts: list[bytes], last_position: int | None = None
    ) -> pa.RecordBatch:
        positions = np.arange(start_position, start_position + len(texts))
        columns = {
            name: pa.repeat(value, len(texts))
            for name, value in zip(("file", "split"), split)
        }
        columns |= {
            "position": positions,
            "whole": (positions != first_position) & (positions != last_position),
            "text": texts,
        }
        return pa.record_batch(columns).filter(
            (positions >= 1) & (positions <= record_count)
        )

    for block in blocks:
        start_position, content = state.record, block.data.tobytes()
        boundaries, state = syntax.bounds(block, state)
        texts = [
            content[previous_end + 1 : end]
            for previous_end, end in pairwise([-1, *boundaries.tolist(), len(content)])
        ]
        partial_record += texts[0]
        if len(boundaries):
            yield build_batch(start_position, [bytes(partial_record), *texts[1:-1]])
            partial_record = bytearray(texts[-1])
    yield build_batch(state.record, [bytes(partial_record)], last_position=state.record)
