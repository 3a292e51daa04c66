"""Format conversations for training, with a loss mask, and parse the formatted output."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm.chat_templates import INSTRUCT, ChatTemplate, Turn, unescape
from cohortwise.llm.columns import quoted_col, map_values, text_or_empty
from cohortwise.llm.prefix_sums import with_prefix_sum
from cohortwise.session import broadcast_if_small

PART_BYTES = 2**20

_RENDERED_SCHEMA = "formatted string, loss_spans array<struct<start: int, end: int>>, n_turns bigint, n_escaped bigint"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

# Added to the size of each turn's role and text, so that empty turns also count towards the part size.
_TURN_OVERHEAD_BYTES = 32

_ROWS_PER_BATCH = 256


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation as ``formatted`` text, verified to round-trip through the template's parser.

    ``loss_spans`` is the loss mask: the zero-based code point offsets, from ``start`` to ``end`` (exclusive), of each
    text whose role is in ``loss_roles``. ``n_turns`` counts the turns, and ``n_escaped`` counts those that conflicted
    with the template's syntax.

    A conversation of up to ``part_bytes`` produces one row, with ``whole`` true and ``part`` 0. A longer one is split
    at turn boundaries into parts of about that size, which are rendered in parallel; concatenating them in ``part``
    order gives the full text. A single turn is never split, regardless of its length.

    Turns are sorted by the order column, nulls last, with ties broken by role and then text. Duplicate rows are kept
    as repeated turns. A null role or text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and rows with a
    null id form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if part_bytes < 1:
        raise ValueError("A part needs at least one byte.")
    rows = turns.select(
        quoted_col(id_column).alias("conv_id"),
        F.struct(
            quoted_col(order_column).isNull().alias("unordered"),
            quoted_col(order_column).alias("order"),
            F.make_valid_utf8(text_or_empty(role_column)).alias("role"),
            F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
        ).alias("turn"),
    )
    sizes_df = rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(_size()).alias("size")
    )
    long_ids_df = broadcast_if_small(
        sizes_df.where(F.col("size") > part_bytes).select("long_id")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    render = partial(_render_parts, template=template, loss_roles=frozenset(loss_roles))
    unsplit_df = render(
        rows.join(long_ids_df, join_condition, "left_anti").withColumn(
            "part", F.lit(0).cast("bigint")
        ),
        whole=True,
    )
    if long_ids_df.isEmpty():
        return unsplit_df
    return unsplit_df.unionByName(
        render(
            _assign_parts(
                rows.join(long_ids_df, join_condition, "left_semi"), part_bytes
            ),
            whole=False,
        )
    )


def parse_chats(chats_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add a column of parsed ``turns`` (role, text) to the output of ``format_chats``. A syntax error fails the job."""

    def parse_row(row: pa.StructScalar) -> list[Turn]:
        return [
            parsed.turn
            for parsed in template.parse(
                row["formatted"].as_py(), row["part"].as_py() > 0
            )
        ]

    turns = map_values(
        F.struct("formatted", "part"),
        lambda: parse_row,
        "array<struct<role: string, text: string>>",
    )
    return chats_df.withColumn("turns", turns)


def digest_chats(chats_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Compute per-conversation counts and checksums of ``format_chats`` output, for validation against the source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Hashing is sequential, so the
    parts of a long conversation stream through one task in order, in small batches. Unsplit conversations are
    processed without a shuffle.
    """
    schema = StructType(
        [chats_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        parts_by_id = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: row["conv_id"],
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(parts, template)}
            for conv_id, parts in parts_by_id
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    parts_df = chats_df.select("conv_id", "part", "whole", "formatted", "loss_spans")
    sorted_parts_df = (
        parts_df.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.where("whole")
        .mapInArrow(digest_partition, schema)
        .unionByName(sorted_parts_df.mapInArrow(digest_partition, schema))
    )


def _size() -> Column:
    return (
        F.octet_length("turn.role").cast("bigint")
        + F.octet_length("turn.text")
        + _TURN_OVERHEAD_BYTES
    )


def _assign_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn to the ``part`` it starts in. Duplicate turns are collapsed into one row until assigned."""
    distinct_df = (
        rows.groupBy("conv_id", "turn")
        .agg(F.count("*").alias("copies"))
        .withColumn("size", _size())
    )
    offsets_df = with_prefix_sum(
        distinct_df, "offset", F.col("size") * F.col("copies"), "conv_id", ["turn"]
    )
    part_range = F.expr(
        f"sequence(offset div {part_bytes}, (offset + size * (copies - 1)) div {part_bytes})"
    )

    def count_copies_before(part_expr: str) -> Column:
        return F.expr(
            f"least(copies, (greatest(0, ({part_expr}) * {part_bytes} - offset) + size - 1) div size)"
        )

    copies_per_part_df = offsets_df.withColumn("part", F.explode(part_range)).select(
        "conv_id",
        "part",
        "turn",
        (count_copies_before("part + 1") - count_copies_before("part"))
        .cast("int")
        .alias("copies"),
    )
    repartitioned_df = copies_per_part_df.where(F.col("copies") > 0).repartition(
        "conv_id", "part"
    )
    return repartitioned_df.select(
        "conv_id", "part", F.explode(F.array_repeat("turn", "copies")).alias("turn")
    )


def _render_parts(
    rows: DataFrame, template: ChatTemplate, loss_roles: frozenset[str], whole: bool
) -> DataFrame:
    def render_part(part: pa.StructScalar) -> tuple:
        turns = list(map(Turn, part["roles"].as_py(), part["texts"].as_py()))
        formatted, parsed_turns, n_escaped = template.render(
            turns, continued=part["part"].as_py() > 0
        )
        loss_spans = [
            (start, end) for turn, start, end in parsed_turns if turn.role in loss_roles
        ]
        return formatted, loss_spans, len(parsed_turns), n_escaped

    parts_df = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    udf_input = F.struct(
        "part", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")
    )
    rendered_df = parts_df.withColumn(
        "rendering", map_values(udf_input, lambda: render_part, _RENDERED_SCHEMA)
    )
    return rendered_df.select(
        "conv_id", "part", F.lit(whole).alias("whole"), "rendering.*"
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["formatted"]
        totals["formatted_chars"] += len(formatted)
        for (role, text), _, _ in template.parse(formatted, continued=part["part"] > 0):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
