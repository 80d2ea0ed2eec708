"""Packing of documents into training sequences of a fixed number of tokens.

Documents are best-fit packed, then a local search exchanges documents between
sequences that are not full.  Each change fills the fuller sequence further at
the cost of the emptier one, which increases the sum of squared fills, until
the emptiest sequences have nothing left.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import cut
from cumulus.llm.token_ids import documents_with_end, read_ranks

#: Pieces packed together in one task; only their last sequences can stay underfull.
GROUP_PIECES = 20_000


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, where they leave the least room; returns the items of each bin."""
    bins, by_room, rooms = [], [[] for _ in range(capacity + 1)], 0  # bit r of rooms: a bin has room r
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(bins)
            bins.append([])
        bins[own].append(item)
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    return bins


def exchange(sizes: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Fill the fullest open bin from emptier ones until it is full or nothing fits better, then the next.

    A bin takes an item in as it is, or for one or two of its own items that
    are smaller together.
    """
    fill = [sum(sizes[k] for k in own) for own in bins]
    where = {k: b for b, own in enumerate(bins) for k in own if fill[b] < capacity}
    by_size, offered = [set() for _ in range(capacity + 1)], 0  # bit s of offered: an emptier bin has an item of size s

    def offer(item: int) -> None:
        nonlocal offered
        by_size[sizes[item]].add(item)
        offered |= 1 << sizes[item]

    def withdraw(item: int) -> None:
        nonlocal offered
        by_size[sizes[item]].discard(item)
        if not by_size[sizes[item]]:
            offered &= ~(1 << sizes[item])

    for item in where:
        offer(item)
    queue = [(-fill[b], b) for b in set(where.values())]
    heapq.heapify(queue)
    while queue:
        filled, b = heapq.heappop(queue)
        if -filled != fill[b] or not bins[b]:
            continue  # an older entry; the bin gave something away since
        for item in bins[b]:
            withdraw(item)
        while room := capacity - fill[b]:
            gain, given = 0, ()
            for n in range(3):
                for own in combinations(bins[b], n):
                    size = sum(sizes[k] for k in own)
                    best = (offered & ((2 << min(size + room, capacity)) - 1)).bit_length() - 1
                    if best - size > gain:
                        gain, given = best - size, own
                if gain == room:
                    break
            if not gain:
                break
            taken = min(by_size[sum(sizes[k] for k in given) + gain])
            other = where[taken]
            withdraw(taken)
            bins[other].remove(taken)
            bins[b].append(taken)
            for item in given:
                bins[b].remove(item)
                bins[other].append(item)
                where[item] = other
                offer(item)
            fill[b] += gain
            fill[other] -= gain
            heapq.heappush(queue, (-fill[other], other))
    return [own for own in bins if own]


def _pieces(ranks: bytes, capacity: int) -> Callable:
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, n in documents_with_end(batch.column(1), ranks):
                count = -(-n // capacity)
                own = np.repeat(np.arange(len(n)), count)
                piece = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
                first = n - (count - 1) * capacity
                start = np.where(piece > 0, first[own] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[own])
                at = (np.cumsum(n) - n)[own] + start
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)).take(pa.array(own)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array([zlib.crc32(ids[a : a + k]) for a, k in zip(at, length)], pa.int64())],
                    ["row", "piece", "start", "length", "ids_crc32"])

    return cut_up


def _packed(capacity: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        group = table.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            part = table.slice(a, b - a).combine_chunks()
            sizes = part.column("length").to_pylist()
            bins = exchange(sizes, best_fit(sizes, capacity), capacity)
            order = [k for own in bins for k in own]
            sequence = [(int(group[a]) << 32) + k for k, own in enumerate(bins) for _ in own]
            offset = [x for own in bins for x in np.cumsum([0, *(sizes[k] for k in own[:-1])]).tolist()]
            part = part.take(pa.array(order)).drop_columns(["group"])
            part = part.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))
            yield from part.to_batches()

    return pack


def pack_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", capacity: int = 2048) -> DataFrame:
    """Pack every document's token ids, followed by id 0, into as few sequences as the search finds.

    A document longer than ``capacity`` is cut into pieces of that length, of
    which the first may be shorter.  Returns one row per piece: the other
    columns of ``docs``, then ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` in that sequence; columns of these names are replaced.  A null
    or empty text is the id 0 alone.  Repeated rows are packed as often as
    they occur.
    """
    new = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    rest = [c for c in docs.columns if c != text_col and c not in new]
    docs = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"))
    schema = docs.select("row").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    pieces = cut(docs.mapInArrow(_pieces(read_ranks(ranks_path), capacity), schema))
    groups = 1 + pieces.count() // GROUP_PIECES
    dealt = pieces.select(F.pmod(F.xxhash64("row", "piece", "ids_crc32"), F.lit(groups)).alias("group"), "*")
    packed = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        _packed(capacity), schema.add("sequence_id", "long").add("offset", "long"))
    return packed.select("row.*", *new)
