"""For each of many sets, the held sets that are most like it, by the members they share.

Which held set is nearer depends only on the number of shared members and on
one size of each set, such as its length. So the held sets are counted by those
two numbers, and only the nearest ones are picked out; pairs are never listed.
Sets meet in blocks of bounded size. The result is exactly that of comparing
all pairs, but for members whose 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Sets that ask, and sets that are held, in one block.
ASKED_PER_BLOCK, HELD_PER_BLOCK = 1_000, 250_000
#: A member that more than one in so many held sets have is kept as a row over all of them, others as a list.
_ROW_SHARE = 32

#: Greater for nearer sets, from the asking set's size, the held sets' sizes and the numbers of shared members.
Nearness = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _members(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The members of all sets end to end, and where each set's begin (with the end as last)."""
    ends = np.r_[0, np.cumsum(sets.combine_chunks().value_lengths().to_numpy(zero_copy_only=False))]
    return sets.combine_chunks().flatten().to_numpy(zero_copy_only=False), ends.astype(np.int64)


class _Held:
    """The held sets of a block by member, in the order of their ids."""

    def __init__(self, sets: pa.ChunkedArray, sizes: np.ndarray, frequent_over: int):
        members, ends = _members(sets)
        order = np.argsort(members, kind="stable")
        self.n = len(sizes)
        self.known, starts = np.unique(members[order], return_index=True)
        self.lists = np.split(np.repeat(np.arange(self.n), np.diff(ends))[order], starts[1:])
        self.sizes, self.size_number = np.unique(sizes, return_inverse=True)
        self.row_over = max(frequent_over, self.n // _ROW_SHARE)
        self.rows: dict[int, np.ndarray] = {}

    def _row(self, member: int) -> np.ndarray:
        if member not in self.rows:
            self.rows[member] = np.zeros(self.n, dtype=np.uint8)
            self.rows[member][self.lists[member]] = 1
        return self.rows[member]

    def nearest(self, members: np.ndarray, size: int, k: int, nearness: Nearness) -> tuple[np.ndarray, np.ndarray]:
        """The `k` nearest sets that share a member, equally near ones by id, and how many each shares."""
        shared = np.zeros(self.n, dtype=np.min_scalar_type(len(members)))
        for member in members:
            if len(self.lists[member]) > self.row_over:
                shared += self._row(member)
            else:
                shared[self.lists[member]] += 1
        met = np.flatnonzero(shared)
        if len(met) > k:
            kind = shared[met].astype(np.int64) * len(self.sizes) + self.size_number[met]
            counts = np.bincount(kind)
            kinds = np.flatnonzero(counts)
            near = nearness(size, self.sizes[kinds % len(self.sizes)], kinds // len(self.sizes))
            order = np.argsort(-near, kind="stable")
            last = near[order[np.searchsorted(np.cumsum(counts[kinds[order]]), k)]]
            place = np.zeros(len(counts), dtype=np.int8)
            place[kinds[near > last]], place[kinds[near == last]] = 2, 1
            place = place[kind]
            nearer = met[place == 2]
            met = np.r_[nearer, met[place == 1][:k - len(nearer)]]
        return met, shared[met]


def _search(k: int, nearness: Nearness, frequent_over: int, asked_names: list[str], held_names: list[str]):
    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        found, shared = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        counts = np.zeros(len(asked), dtype=np.int64)
        if len(asked) and len(held):
            held = held.sort_by(held_names[0])
            sets = _Held(held["_members"], held["_size"].to_numpy(), frequent_over)
            members, ends = _members(asked["_members"])
            at = np.minimum(np.searchsorted(sets.known, members), len(sets.known) - 1)
            is_known = sets.known[at] == members
            for i, size in enumerate(asked["_size"].to_pylist()):
                mine = slice(ends[i], ends[i + 1])
                near, n = sets.nearest(at[mine][is_known[mine]], size, k, nearness)
                counts[i] = len(near)
                found.append(near)
                shared.append(n.astype(np.int64))
        left = asked.select(asked_names).take(pa.array(np.repeat(np.arange(len(asked)), counts)))
        right = held.select(held_names).take(pa.array(np.concatenate(found)))
        return pa.table([*left.columns, *right.columns, pa.array(np.concatenate(shared).astype(np.int32))],
                        names=[*asked_names, *held_names, "n_shared"])

    return find


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest_sets(asked: DataFrame, held: DataFrame, members: tuple[str, str], sizes: tuple[str, str], k: int,
                 nearness: Nearness, frequent_over: int = 0) -> DataFrame:
    """Pairs of an `asked` and a `held` row that share members, with n_shared; each asked row's `k` nearest are among them.

    `members` and `sizes` name the columns of both sides that hold the distinct members and the size. All other
    columns come back; the first one of `held` is its id, which decides between equally near sets. Each block of
    held sets gives up to `k` rows, so the caller ranks them. Sets without members are left out.
    """
    def prepared(rows: DataFrame, side: int) -> DataFrame:
        kept = [c for c in rows.columns if c != members[side]]
        return rows.filter(F.size(members[side]) > 0).select(
            *kept, F.transform(members[side], lambda m: F.xxhash64(m)).alias("_members"), F.col(sizes[side]).cast("long").alias("_size"))

    asked, held = prepared(asked, 0), prepared(held, 1)
    asked_names, held_names = asked.columns[:-2], held.columns[:-2]
    asked_blocks, held_blocks = 1 + asked.count() // ASKED_PER_BLOCK, 1 + held.count() // HELD_PER_BLOCK
    keys = ["_asked_block", "_held_block"]

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        numbered = rows.withColumn(own, F.pmod(F.xxhash64(*rows.columns[:-2]), F.lit(n_own)).cast("int"))
        return numbered.withColumn(other, _each(n_other)).repartition(2 * asked_blocks * held_blocks, *keys)

    schema = StructType([*asked.schema.fields[:-2], *held.schema.fields[:-2]]).add("n_shared", "integer")
    return (dealt(asked, keys[0], asked_blocks, keys[1], held_blocks).groupBy(*keys)
            .cogroup(dealt(held, keys[1], held_blocks, keys[0], asked_blocks).groupBy(*keys))
            .applyInArrow(_search(k, nearness, frequent_over, asked_names, held_names), schema))
