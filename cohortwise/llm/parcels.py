"""Shuffle integer tables as batched, compressed messages.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would take several times the size of
the text. Instead, all entries from one group to another are packed into a single row, which Spark shuffles by address.

With very many groups, each row would degenerate to a single entry. Entries are then routed over two or more shuffles,
through relays that rebatch them, which bounds the number of messages that a group sends or receives per topic.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortwise.llm.components import mix64

MESSAGE_SCHEMA = "address long, sender long, topic string, body binary, route binary"

# Serialized table header: entry count, field count, bytes per value, and whether the first field is delta-encoded.
_HEADER_FORMAT = "<IHB?"


class Message(NamedTuple):
    """A serialized table. In relayed messages, ``route`` holds each entry's final address and original sender."""

    address: int
    sender: int
    topic: str
    body: bytes
    route: bytes | None = None


_ARROW_SCHEMA = pa.schema(
    zip(
        Message._fields, (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary())
    )
)


@dataclass(frozen=True)
class MessageExchange:
    """Routes messages among roughly ``groups`` groups, each sending at most about ``fan_out`` messages per topic."""

    groups: int
    fan_out: int

    @property
    def hops(self) -> int:
        """The number of shuffles needed to route an entry to its destination."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.groups)

    def deliver(
        self, handler: Callable[[Mailbox], pa.Table], schema: str, *messages: DataFrame
    ) -> DataFrame:
        """Group messages by address, apply ``handler`` to each mailbox, and return the resulting rows."""

        def process_group(group: pa.Table) -> pa.Table:
            received = map(
                Message, *(group[name].to_pylist() for name in Message._fields)
            )
            return handler(Mailbox(self, group["address"][0].as_py(), received))

        return (
            reduce(DataFrame.union, messages)
            .groupBy("address")
            .applyInArrow(process_group, schema)
        )

    def exchange(
        self, handler: Callable[[Mailbox], None], *messages: DataFrame
    ) -> DataFrame:
        """Apply ``handler`` to each address's mailbox and return the messages it sends."""

        def run_handler(mail: Mailbox) -> pa.Table:
            handler(mail)
            return mail.sent()

        return self.relayed(self.deliver(run_handler, MESSAGE_SCHEMA, *messages))

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Route newly sent messages through any relays, leaving them one shuffle from their destinations."""
        for hop in range(2, self.hops + 1):
            messages = self.deliver(
                partial(Mailbox.relay, hop=hop), MESSAGE_SCHEMA, messages
            )
        return messages

    def returned(self, messages: DataFrame) -> DataFrame:
        """Return the same entries, readdressed to their senders."""
        if self.hops > 1:
            return self.exchange(Mailbox.send_back, messages)
        return messages.selectExpr(
            "sender AS address", "address AS sender", "topic", "body", "route"
        )

    def stops(self, hop: int, addresses: np.ndarray, senders: np.ndarray) -> np.ndarray:
        """Return each entry's address after ``hop``. Later hops use more destination hash and less sender hash."""
        if hop == self.hops:
            return addresses
        base = math.ceil(self.groups ** (1 / self.hops))
        address_buckets = base**hop
        sender_buckets = base ** (self.hops - hop)
        return -1 - (
            mix64(addresses) % address_buckets * sender_buckets
            + mix64(senders) % sender_buckets
        ).astype(np.int64)


class Mailbox:
    """The incoming and outgoing messages of one address. Tables are arrays of shape (fields, entries)."""

    def __init__(
        self, post: MessageExchange, address: int, messages: Iterable[Message] = ()
    ) -> None:
        self.post, self.address = post, address
        self._received: dict[str, list[Message]] = defaultdict(list)
        for message in sorted(messages, key=attrgetter("sender")):
            self._received[message.topic].append(message)
        self._sent: list[Message] = []
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, topic: str, num_fields: int = 0) -> np.ndarray:
        """Concatenate a topic's tables in sender order, or return an empty table of ``num_fields`` fields if none."""
        if not self._received[topic]:
            return np.zeros((num_fields, 0), np.int64)
        table = self._bodies(topic)
        return (
            table
            if self.post.hops == 1
            else table[:, np.argsort(self._routes(topic)[1], kind="stable")]
        )

    def senders(self, topic: str) -> np.ndarray:
        """Return the sender of each entry, in the same order as ``read``."""
        return np.sort(self._routes(topic)[1], kind="stable")

    def send(
        self, topic: str, addresses: np.ndarray, table: Sequence[np.ndarray]
    ) -> None:
        """Send each entry to its address. Entries for one address must be contiguous; their order is preserved."""
        if self.post.hops == 1:
            self._dispatch(topic, addresses, np.asarray(table))
        else:
            route = np.array(
                [addresses, np.full(len(addresses), self.address)], np.int64
            )
            self._send_on(topic, np.asarray(table), route, hop=1)

    def send_back(self) -> None:
        """Send all received entries back to their senders."""
        for topic in self._received:
            self.send(topic, self.senders(topic), self.read(topic))

    def keep(self, topic: str, table: Sequence[np.ndarray]) -> None:
        """Send a table to this mailbox's own address for use in a later step."""
        self._dispatch(topic, np.full(len(table[0]), self.address), np.asarray(table))

    def hold(self, *topics: str) -> None:
        """Re-emit the messages received on these topics unchanged."""
        self._sent += [message for topic in topics for message in self._received[topic]]

    def relay(self, hop: int) -> pa.Table:
        """Return the messages for the next hop. Relays have negative addresses; messages elsewhere pass through."""
        for topic in self._received:
            if self.address < 0:
                self._send_on(topic, self._bodies(topic), self._routes(topic), hop)
            else:
                self.hold(topic)
        return self.sent()

    def sent(self) -> pa.Table:
        """Return the outgoing messages as an Arrow table."""
        return (
            pa.table(list(map(list, zip(*self._sent))), schema=_ARROW_SCHEMA)
            if self._sent
            else _ARROW_SCHEMA.empty_table()
        )

    def _bodies(self, topic: str) -> np.ndarray:
        return np.concatenate(
            [self._unpack(message.body) for message in self._received[topic]], axis=1
        )

    def _routes(self, topic: str) -> np.ndarray:
        def decode_route(message: Message) -> np.ndarray:
            if message.route:
                return self._unpack(message.route)
            num_entries = struct.unpack_from(_HEADER_FORMAT, message.body)[0]
            return np.broadcast_to(
                [[message.address], [message.sender]], (2, num_entries)
            )

        return np.concatenate(
            [np.zeros((2, 0), np.int64), *map(decode_route, self._received[topic])],
            axis=1,
        )

    def _send_on(
        self, topic: str, table: np.ndarray, route: np.ndarray, hop: int
    ) -> None:
        next_addresses = self.post.stops(hop, *route)
        sort_order = np.argsort(next_addresses, kind="stable")
        self._dispatch(
            topic,
            next_addresses[sort_order],
            table[:, sort_order],
            route[:, sort_order],
        )

    def _dispatch(self, topic: str, addresses: np.ndarray, *tables: np.ndarray) -> None:
        if len(addresses):
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(addresses)) + 1, len(addresses)]
            ):
                packed = (self._pack(table[:, start:end]) for table in tables)
                self._sent.append(
                    Message(int(addresses[start]), self.address, topic, *packed)
                )

    def _pack(self, table: np.ndarray) -> bytes:
        """Serialize a table. Delta-encoding a sorted first field and splitting into byte planes improve compression."""
        table = np.array(table, "<i8", order="C")
        delta_encoded = bool((table[0, 1:] >= table[0, :-1]).all())
        if delta_encoded:
            table[0, 1:] = np.diff(table[0])
        (num_fields, num_entries), byte_width = (
            table.shape,
            (int(table.view("<u8").max()).bit_length() + 7) // 8,
        )
        planes = (
            table.view(np.uint8)
            .reshape(num_fields, num_entries, 8)[:, :, :byte_width]
            .transpose(0, 2, 1)
        )
        return struct.pack(
            _HEADER_FORMAT, num_entries, num_fields, byte_width, delta_encoded
        ) + self._compressor.compress(planes.tobytes())

    def _unpack(self, packed: bytes) -> np.ndarray:
        num_entries, num_fields, byte_width, delta_encoded = struct.unpack_from(
            _HEADER_FORMAT, packed
        )
        planes = np.frombuffer(
            self._decompressor.decompress(packed[struct.calcsize(_HEADER_FORMAT) :]),
            np.uint8,
        )
        value_bytes = np.zeros((num_fields, num_entries, 8), np.uint8)
        for byte_index, plane in enumerate(
            planes.reshape(num_fields, byte_width, num_entries).transpose(1, 0, 2)
        ):
            value_bytes[:, :, byte_index] = plane
        table = value_bytes.view("<i8")[:, :, 0]
        if delta_encoded:
            table[0] = table[0].cumsum()
        return table


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Return the messages on the given topics."""
    return messages.filter(messages["topic"].isin(*topics))
