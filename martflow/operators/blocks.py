"""Iterative message passing between members and their groups, without shuffling any ids.

Members and groups are each hash-partitioned into *blocks* of bounded size, one row per block. A
member has one *slot* (``seat`` in the schema) in every block that holds any of its groups, so even
a high-degree member costs one slot per block. Two blocks exchange a *message* (collected in
``parcels``): the values of their shared slots, ordered by member id. Both sides precompute the
mapping from position to member, so only eight bytes per slot are shuffled. MLlib's ALS exchanges
its factors in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    dense_rank,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from martflow.sources.scratch import cached
from martflow.sources.sizes import get_core_count

MEMBERSHIPS_PER_BLOCK = 1 << 16
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Blocks:
    """The blocks of ``members`` and of ``groups``, each split into ``tasks`` partitions.

    A member block has a ``members`` array. Each entry has an id (``member``), slots (``seats``) and
    a ``weight``: the number of other members in its groups, counted once per group.
    """

    members: DataFrame
    groups: DataFrame
    tasks: int

    def send(self, members: DataFrame, values: Column) -> DataFrame:
        """Return the group-to-member messages with the sum of the other members' ``values``."""

        def build_request(route: Column) -> Column:
            payload = transform(route["seats"], lambda member: col("numbers")[member])
            return _build_message(route, payload)

        def build_reply(route: Column, received: Column) -> Column:
            return _build_message(
                route, zip_with(route["seats"], received, sum_excluding_self)
            )

        def sum_excluding_self(groups: Column, own_value: Column) -> Column:
            totals = col("totals")
            return aggregate(
                groups, lit(0.0), lambda acc, i: acc + (totals[i] - own_value)
            )

        requests = members.withColumn("numbers", values).select(
            inline(transform("routes", build_request))
        )
        group_totals = self._deliver(requests, self.groups, col("groups"))
        return group_totals.select(inline(zip_with("routes", "parcels", build_reply)))

    def receive(self, messages: DataFrame) -> DataFrame:
        """Return the member blocks with ``totals``, the sum of incoming values for each member."""
        return self._deliver(messages, self.members, col("members.seats"))

    def _deliver(
        self, messages: DataFrame, blocks: DataFrame, slot_lists: Column
    ) -> DataFrame:
        def sum_slots(slots: Column) -> Column:
            return aggregate(
                slots, lit(0.0), lambda acc, slot: acc + col("inbox")[slot]
            )

        # Flatten before the join; otherwise Spark would repeat the flatten for every slot.
        sorted_payloads = _collect_sorted("sender", "numbers")
        inboxes = (
            messages.repartition(self.tasks, "block")
            .groupBy("block")
            .agg(
                sorted_payloads.alias("parcels"),
                flatten(sorted_payloads).alias("inbox"),
            )
        )
        joined = blocks.join(inboxes.hint("shuffle_hash"), "block")
        return joined.withColumn("totals", transform(slot_lists, sum_slots))


@contextmanager
def in_blocks(memberships: DataFrame) -> Iterator[Blocks]:
    """Cache materialized memberships as blocks. A lost block is rebuilt with the same positions."""
    n_blocks = max(ceil(memberships.count() / MEMBERSHIPS_PER_BLOCK), 1)
    n_tasks = max(
        ceil(n_blocks / BLOCKS_PER_TASK), min(n_blocks, get_core_count(memberships))
    )
    group_block, member_block = (
        pmod(xxhash64(key), lit(n_blocks)) for key in ("group", "member")
    )
    by_group = memberships.withColumns({"block": group_block, "peer": member_block})
    by_group = by_group.repartition(n_tasks, "block")
    slots = by_group.groupBy("block", "peer", "member").agg(F.sum(col("size") - 1))
    by_member = slots.toDF("peer", "block", "member", "weight").repartition(
        n_tasks, "block"
    )

    sorted_slots = sort_array(collect_list("seat")).alias("seats")
    member_struct = struct("member", F.sum("weight").alias("weight"), sorted_slots)
    with (
        cached(
            _pack_blocks(by_member, "member", member_struct, F.min("index"))
        ) as members,
        cached(
            _pack_blocks(by_group, "group", sorted_slots, collect_list("index"))
        ) as groups,
    ):
        yield Blocks(members, groups, n_tasks)


def _pack_blocks(
    rows: DataFrame, key: str, key_agg: Column, slot_agg: Column
) -> DataFrame:
    """Return one row per block: an array of ``key_agg``, and per-peer ``routes`` of ``slot_agg``.

    Both aggregates may reference ``seat``, the position in the block's inbox, and ``index``, the
    key's position in the block.
    """
    block_window = Window.partitionBy("block")
    indexed = rows.withColumns(
        {
            "seat": dense_rank().over(block_window.orderBy("peer", "member")) - 1,
            "index": dense_rank().over(block_window.orderBy(key)) - 1,
        }
    )
    entries = (
        indexed.groupBy("block", key)
        .agg(key_agg.alias("entry"))
        .groupBy("block")
        .agg(_collect_sorted(key, "entry").alias(f"{key}s"))
    )
    routes = (
        indexed.groupBy("block", "peer", "member")
        .agg(slot_agg.alias("entry"))
        .groupBy("block", "peer")
        .agg(
            struct("peer", _collect_sorted("member", "entry").alias("seats")).alias(
                "route"
            )
        )
        .groupBy("block")
        .agg(_collect_sorted("peer", "route").alias("routes"))
    )
    return entries.join(routes.hint("shuffle_hash"), "block")


def _build_message(route: Column, payload: Column) -> Column:
    sender = col("block").alias("sender")
    return struct(route["peer"].alias("block"), sender, payload.alias("numbers"))


def _collect_sorted(order: str, value: str) -> Column:
    """Collect ``value`` into an array sorted by ``order``, which must be unique per group."""
    return sort_array(collect_list(struct(order, value)))[value]
