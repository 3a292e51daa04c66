"""Test connected components, prefix sums and message exchange against brute-force references."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm.components import (
    connected_components,
    min_reachable_nodes,
    merge_components,
)
from cohortwise.llm.parcels import Mailbox, Message, MessageExchange
from cohortwise.llm.prefix_sums import with_prefix_sum
from cohortwise.llm.storage import checkpoint_and_release
from cohortwise.session import session_settings
from tests.llm.graphs import reference_connected_components
from tests.support import executed_plans, table, collect_tuples


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_min_reachable_nodes_matches_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(min_reachable_nodes(left, right, 31))
    ) == reference_connected_components(range(31), edges)


@pytest.mark.parametrize("links_per_task", [10_000, 100])
def test_finds_chain_star_and_random_components_at_any_task_size(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(1000, 1150), 150)),
        *((-(2**63), leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(100)),
        (2**63 - 1, 2**63 - 1),
    ]
    edges_df = table(
        spark,
        "left long, right long",
        *({"left": left, "right": right} for left, right in edges),
    )
    actual = collect_tuples(connected_components(edges_df, links_per_task))
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in actual] == nodes
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)
    assert len({component for _, component in actual}) == len(
        set(reference_connected_components(nodes, edges).values())
    )


def test_star_graph_split_across_tasks_converges_in_two_iterations(spark):
    with executed_plans(spark) as plans:
        components_df = connected_components(
            spark.range(1, 41).selectExpr("0L AS left", "id AS right"), links_per_task=2
        )
    assert sum("MapInArrow" in plan for plan in plans) == 2
    assert collect_tuples(components_df.groupBy("component").count(), "count") == [
        (41,)
    ]


def test_new_edges_merge_existing_components_and_new_nodes(spark):
    existing_df = spark.range(6).selectExpr("id AS node", "id - id % 2 AS component")
    edges_df = table(
        spark,
        "left long, right long",
        *({"left": a, "right": b} for a, b in [(0, 9), (9, 2), (7, 8)]),
    )
    merged_df = (
        merge_components(existing_df, edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in collect_tuples(merged_df)) == [
        [0, 1, 2, 3, 9],
        [4, 5],
        [7, 8],
    ]
    assert merge_components(existing_df, edges_df.filter("left < 0")) is existing_df


def test_prefix_sum_handles_skewed_group_across_range_partitions(spark):
    group_col = F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, "cold")
    input_df = spark.range(500).select(
        group_col.alias("group"), (F.col("id") * 7919 % 500).alias("key"), "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = collect_tuples(
            with_prefix_sum(input_df, "before", F.col("id"), "group", ["key"])
        )
    for group, key, _, prefix_sum in rows:
        assert prefix_sum == sum(
            amount
            for other_group, other_key, amount, _ in rows
            if other_group == group and other_key < key
        )


def test_checkpoint_releases_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def get_shuffle_ids():
        return set(
            re.findall(r"shuffle_\d+", disk_block_manager.getAllFiles().toString())
        )

    initial_shuffle_ids = get_shuffle_ids()
    checkpointed_df = checkpoint_and_release(spark.range(100).repartition(3))
    assert (
        get_shuffle_ids() <= initial_shuffle_ids
        and len(checkpointed_df.collect()) == 100
    )


def make_mailboxes(post, batches):
    messages_by_address = defaultdict(list)
    for row in (row for batch in batches for row in batch.to_pylist()):
        messages_by_address[row["address"]].append(Message(**row))
    return [
        Mailbox(post, address, messages)
        for address, messages in messages_by_address.items()
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)), min_size=1
    ),
    st.booleans(),
)
def test_message_payload_round_trips(entries, presorted):
    payload = np.array(sorted(entries) if presorted else entries, np.int64).T
    mailbox = Mailbox(MessageExchange(4, 4), 3)
    mailbox.keep("topic", payload)
    [inbox] = make_mailboxes(mailbox.post, [mailbox.sent()])
    assert np.array_equal(inbox.read("topic", 2), payload)
    assert inbox.senders("topic").tolist() == [3] * len(entries)


def test_relaying_bounds_message_count_and_preserves_entry_order():
    exchange, addresses, batches = (
        MessageExchange(groups=125, fan_out=6),
        np.arange(125).repeat(2),
        [],
    )
    for sender in range(125):
        mailbox = Mailbox(exchange, sender)
        mailbox.send("topic", addresses, [1000 * sender + np.arange(250)])
        batches.append(mailbox.sent())
    for hop in (2, 3):
        assert sum(map(len, batches)) <= 125 * 6
        batches = [mailbox.relay(hop) for mailbox in make_mailboxes(exchange, batches)]
    assert (
        sum(map(len, batches)) <= 125 * 6
        and len(make_mailboxes(exchange, batches)) == 125
    )
    for mailbox in make_mailboxes(exchange, batches):
        assert np.array_equal(mailbox.senders("topic"), addresses)
        assert np.array_equal(
            mailbox.read("topic")[0],
            1000 * addresses + 2 * mailbox.address + np.arange(250) % 2,
        )
