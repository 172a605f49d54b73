"""Message passing that shuffles arrays instead of rows, for jobs that move per-word corpus data.

A *message* is a row with an address and a few serialised arrays. A step groups messages by address
and turns each group into new messages; Spark handles partitioning, shuffling and fault recovery.

If many senders each wrote to every address, messages would shrink to single elements. At that scale
they are routed through *relays*, each of which combines the elements of several senders and splits
them by one more digit of the address, so a message holds thousands of elements at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pitlake.llm.arrays import group_indices_by_key, release_memory, hash_rows
from pitlake.llm.compact import pack, unpack

FAN_OUT = 256

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.string(),
        "arrays": pa.binary(),
        "amount": pa.int64(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

Array = np.ndarray | pa.Array


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages between about ``size`` senders and as many addresses, all non-negative.

    Each sender or relay emits at most roughly ``fan_out`` messages of each kind.
    """

    size: int
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.size)

    def deliver(
        self,
        step: Callable[[Mailbox], None],
        state_df: DataFrame,
        incoming_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``step`` for each address in either input and return the messages it sends."""

        def run_step(mailbox: Mailbox) -> pa.Table:
            step(mailbox)
            return mailbox.sent()

        return self.relayed(
            self.tabulate(run_step, state_df, incoming_df, MESSAGE_SCHEMA)
        )

    def tabulate(
        self,
        step: Callable[[Mailbox], pa.Table],
        state_df: DataFrame,
        incoming_df: DataFrame | None,
        schema: StructType | str,
    ) -> DataFrame:
        """Run ``step`` for each address and combine the resulting tables into a DataFrame.

        The inputs are cogrouped, so ``state_df`` is not shuffled if it is partitioned by address.
        """

        def process_group(received: pa.Table) -> pa.Table:
            result = step(
                Mailbox(
                    self,
                    received["address"][0].as_py(),
                    received.cast(_MESSAGE_ARROW_SCHEMA),
                )
            )
            release_memory()
            return result

        def process_cogroup(state: pa.Table, incoming: pa.Table) -> pa.Table:
            return process_group(
                pa.concat_tables(
                    table.cast(_MESSAGE_ARROW_SCHEMA)
                    for table in (state, incoming)
                    if len(table)
                )
            )

        if incoming_df is None:
            return state_df.groupBy("address").applyInArrow(process_group, schema)
        cogrouped = state_df.groupBy("address").cogroup(incoming_df.groupBy("address"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Route newly sent messages through the relays, if there are any."""
        for hop in range(2, self.hops + 1):
            messages = self.tabulate(
                partial(Mailbox.relay, hop=hop), messages, None, MESSAGE_SCHEMA
            )
        return messages

    def stops(self, hop: int, addresses: np.ndarray, senders: np.ndarray) -> np.ndarray:
        """Return each element's address after ``hop``: a relay, or its destination on the last hop.

        A relay id takes ``hop`` digits from the destination's hash and the rest from the sender's.
        """
        if hop == self.hops:
            return addresses
        base = ceil(self.size ** (1 / self.hops))
        sender_digits = hash_rows(senders) % base ** (self.hops - hop)
        return -1 - (sender_digits * base**hop + hash_rows(addresses) % base**hop)


class Mailbox:
    """The incoming and outgoing messages of one ``address``."""

    def __init__(
        self, post: MessageRouter, address: int, received: pa.Table | None = None
    ):
        self.address = address
        self._post, self._received = post, received
        self._sent: list[tuple] = []

    def send(self, addresses: np.ndarray, kind: str, *arrays: Array) -> None:
        """Send each element of the equal-length arrays to its corresponding address."""
        self._dispatch(
            1, kind, addresses, np.full(len(addresses), self.address), *arrays
        )

    def read(self, kind: str) -> list[Array]:
        """Return the senders and received arrays, ordered by sender and then by send order.

        Returns an empty list if no messages of this kind were received.
        """
        if not (columns := self._opened(kind)[1:]):
            return []
        return _take_rows(columns, np.argsort(columns[0], stable=True))

    def keep(self, kind: str, *arrays: Array) -> None:
        """Save arrays as state by sending them to this address. Their lengths may differ."""
        self._sent.append((self.address, kind, pack(*arrays), None))

    def recall(self, kind: str) -> list[Array]:
        """Return the arrays saved by ``keep`` in an earlier step, or an empty list if none were."""
        return self._opened(kind)

    def count(self, **increments: int) -> None:
        """Increment the named counters, which ``totals`` aggregates."""
        self._sent += [
            (self.address, name, None, int(amount))
            for name, amount in increments.items()
        ]

    def sent(self) -> pa.Table:
        columns = list(zip(*self._sent, strict=True))
        return (
            pa.table(columns, schema=_MESSAGE_ARROW_SCHEMA)
            if columns
            else _MESSAGE_ARROW_SCHEMA.empty_table()
        )

    def relay(self, hop: int) -> pa.Table:
        """Forward a relay's messages. Messages already at their destination are left unchanged."""
        if self.address >= 0:
            return self._received
        for kind in self._received["kind"].unique().to_pylist():
            self._dispatch(hop, kind, *self._opened(kind))
        return self.sent()

    def _dispatch(self, hop: int, kind: str, *columns: Array) -> None:
        for next_address, indices in group_indices_by_key(
            self._post.stops(hop, *columns[:2])
        ):
            self._sent.append(
                (next_address, kind, pack(*_take_rows(columns, indices)), None)
            )

    def _opened(self, kind: str) -> list[Array]:
        payloads = self._received["arrays"].filter(
            pc.equal(self._received["kind"], kind)
        )
        return [
            (
                pa.concat_arrays(chunks)
                if isinstance(chunks[0], pa.Array)
                else np.concatenate(chunks)
            )
            for chunks in zip(
                *(unpack(payload.as_py()) for payload in payloads), strict=True
            )
        ]


def totals(*names: str) -> dict[str, Column]:
    """Return aggregate expressions that sum the named counters across all mailboxes."""
    return {
        name: zeroifnull(F.sum(when(col("kind") == name, col("amount")))).alias(name)
        for name in names
    }


def _take_rows(columns: Iterable[Array], indices: np.ndarray) -> list[Array]:
    """Select rows by index, avoiding NumPy's ``take``, which copies non-contiguous arrays in full."""
    return [
        column.take(indices) if isinstance(column, pa.Array) else column[indices]
        for column in columns
    ]
