"""Removal of long byte strings that occur earlier in the collection.

A byte goes when it lies in a string of ``length`` bytes that also starts at an
earlier position, where positions are ordered by document and offset.

1. Every text is cut at *anchors*: the smallest hash of ``ANCHOR`` bytes in each
   window of ``length`` bytes.  Equal windows have equal anchors, so only
   stretches with a common anchor need comparing.
2. Stretches that are equal as a whole keep their earliest copy.
3. What is left, the differing stretches around a common anchor, has its windows
   sorted by deep-shallow suffix sorting: multikey sorting to a shallow depth,
   then blind tries for groups with longer common prefixes.  Of equal windows
   the earliest one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P
from cumulus.llm.components import cut

#: Bytes hashed for an anchor.
ANCHOR = 24
#: Bytes that multikey sorting compares before blind tries take over.
SHALLOW = 32
#: Longer texts are searched for anchors in pieces of so many windows.
PIECE = 1 << 23
_PLACE = np.uint64(24)
_NULL_ID = -(2**63)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    step, least = 1, values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - step :]) if width > step else least


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with a common anchor: text, first window, last window, anchor hash and content hash."""
    sums, found = P.prefix_sums(data), []
    for a in range(0, max(0, len(data) - length + 1), PIECE):
        end = min(len(data), a + PIECE + length - 1)
        at = np.arange(a, end - ANCHOR + 1)
        hashes = P.span_hashes(sums, at, at + ANCHOR)
        place = (hashes >> _PLACE << _PLACE) | (at - a).astype(np.uint64)
        anchor = (least_in_windows(place, length - ANCHOR + 1) & np.uint64((1 << 24) - 1)).astype(np.int64) + a
        window = np.arange(a, a + len(anchor))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, a, a + len(anchor))))
        inside = window + length <= offsets[text + 1]
        text, window, anchor = text[inside], window[inside], anchor[inside]
        run = P.runs(text, anchor)
        first, last = run[:-1], run[1:] - 1
        found.append((text[first], window[first], window[last], anchor[first], hashes[anchor[first] - a]))
    text, first, last, anchor, key = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)]
    content = P.mix(P.span_hashes(sums, first, last + length) ^ ((anchor - first) * 1000 + last - first).astype(np.uint64))
    return {"text": text, "first": first - offsets[text], "last": last - offsets[text], "key": key, "content": content}


def deep_shallow_sort(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts`` within each group.

    Returns the order and, in that order, a number that equal strings of a
    group share.  ``data`` needs 8 bytes more than the last string.
    """
    word = np.lib.stride_tricks.sliding_window_view(data, 8)
    read = lambda at: np.ascontiguousarray(word[at]).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(group, kind="stable")
    size = np.diff(P.runs(group[order]))
    cell = np.repeat(np.cumsum(size) - size, size)  # strings that tie so far share a cell, named by its first place

    def split(tied: np.ndarray, rank: np.ndarray, settled: int | None = None) -> np.ndarray:
        """Put the strings at tied places in order of rank; returns the places that tie still."""
        by = np.lexsort((rank, cell[tied]))
        order[tied], rank = order[tied[by]], rank[by]
        at = P.runs(cell[tied], rank)
        n = np.diff(at)
        cell[tied] = np.repeat(tied[at[:-1]], n)
        return tied[np.repeat(n > 1, n) & (rank != settled if settled is not None else True)]

    tied, shallow = np.flatnonzero(np.repeat(size > 1, size)), min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        tied = split(tied, read(starts[order[tied]] + depth))
    while len(tied):
        # A level of the blind tries: strings leave the first string of their
        # cell at a length and by a byte, and only these are compared.
        own, leader = starts[order[tied]], starts[order[cell[tied]]]
        common, going = np.full(len(tied), length), np.arange(len(tied))
        for depth in range(shallow, length, 8):
            differ = read(own[going] + depth) ^ read(leader[going] + depth)
            ends = differ > 0
            equal_bytes = sum((differ[ends] >> np.uint64(56 - 8 * k) == 0).astype(np.int64) for k in range(8))
            common[going[ends]] = np.minimum(depth + equal_bytes, length)
            going = going[~ends]
        byte = data[own + np.minimum(common, length - 1)].astype(np.int64)
        less = byte < data[leader + np.minimum(common, length - 1)]
        side = np.where(less, common * 256 + byte - (1 << 40), (1 << 40) - common * 256 + byte)
        tied = split(tied, np.where(common == length, 0, side), settled=0)
    return order, cell


def _earliest(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, in order of key: its place, and whether an entry of the same key is earlier."""
    order = np.argsort(key, kind="stable")
    n = np.diff(P.runs(key[order]))
    shared = np.flatnonzero(np.repeat(n > 1, n))
    some = order[shared]
    by = some[np.lexsort((starts[some], tags[some], ids[some], key[some]))]
    order[shared] = by
    repeated = np.zeros(len(order), bool)
    repeated[1:] = key[order][1:] == key[order][:-1]
    # Repeats of one row, with the same id and text, are the same document.
    again = np.flatnonzero(repeated)
    first = order[np.maximum.accumulate(np.where(repeated, 0, np.arange(len(order))))[again]]
    mine = order[again]
    repeated[again] = (ids[mine] != ids[first]) | (tags[mine] != tags[first]) | (starts[mine] != starts[first])
    return order, repeated


def _spans(ids: np.ndarray, tags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Join spans of a document that touch."""
    order = np.lexsort((begin, tags, ids))
    ids, tags, begin, end = ids[order], tags[order], begin[order], end[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]) | (begin[1:] > end[:-1])
    at = np.flatnonzero(new)
    return {"id": ids[at], "tag": tags[at], "begin": begin[at].astype(np.int64),
            "end": (np.maximum.reduceat(end, at) if len(at) else end).astype(np.int64)}


_STRETCH, _SPAN = range(2)
_ENTRY = (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int32)


def _anchored(length: int, buckets: int) -> Callable:
    def sent(held: list) -> Iterator[pa.RecordBatch]:
        key, content, ids, tags, first, last = (np.concatenate(x) for x in zip(*held))
        order, repeated = _earliest(ids, tags, first, content)
        gone, kept = order[repeated], order[~repeated]
        if len(kept):
            yield P.pack((key[kept] % np.uint64(buckets)).astype(np.int64) * 2 + _STRETCH,
                         *(x[kept] for x in (key, content, ids, tags, first, last)))
        if len(gone):
            s = _spans(ids[gone], tags[gone], first[gone], last[gone] + length)
            none = np.zeros(len(s["id"]), np.uint64)
            yield P.pack(s["id"] % buckets * 2 + _SPAN, none, none, s["id"], s["tag"], s["begin"].astype(np.int32), s["end"].astype(np.int32))

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, tags = (batch.column(k).to_numpy() for k in (0, 1))
            for row, data, offsets in P.text_chunks(batch.column(2)):
                found = stretches(data, offsets, length)
                of = found["text"] + row
                held.append((found["key"], found["content"], ids[of], tags[of], found["first"].astype(np.int32), found["last"].astype(np.int32)))
                n += len(of)
                if n >= P.FLUSH_ENTRIES:
                    yield from sent(held)
                    held, n = [], 0
        if held:
            yield from sent(held)

    return cut_texts


def _compared(length: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of repeated stretches, and the stretches that share only their anchor (with its hash)."""
        for bucket, key, content, ids, tags, first, last in P.unpack(batches, *_ENTRY):
            if bucket % 2 == _SPAN:
                found = {"id": ids, "tag": tags, "begin": first.astype(np.int64), "end": last.astype(np.int64)}
                yield pa.RecordBatch.from_pydict(found | {"key": pa.nulls(len(ids), pa.int64())})
                continue
            order, repeated = _earliest(ids, tags, first, content)
            gone, kept = order[repeated], order[~repeated]
            found = _spans(ids[gone], tags[gone], first[gone], last[gone] + length)
            yield pa.RecordBatch.from_pydict(found | {"key": pa.nulls(len(found["id"]), pa.int64())})
            kept = kept[np.argsort(key[kept], kind="stable")]
            n = np.diff(P.runs(key[kept]))
            kept = kept[np.repeat(n > 1, n)]
            yield pa.RecordBatch.from_pydict({"id": ids[kept], "tag": tags[kept], "begin": first[kept].astype(np.int64),
                                              "end": last[kept].astype(np.int64) + length, "key": key[kept].view(np.int64)})

    return compare


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every stretch listed with its document."""
    for batch in batches:
        ids, tags, listed = (batch.column(k) for k in (0, 1, 3))
        texts = batch.column(2).cast(pa.large_binary())
        rows = {"key": [], "id": [], "tag": [], "begin": [], "content": []}
        for k in range(len(batch)):
            text = texts[k].as_buffer()
            for x in listed[k].as_py():
                rows["key"].append(x["key"])
                rows["begin"].append(x["begin"])
                rows["content"].append(text.slice(x["begin"], x["end"] - x["begin"]).to_pybytes())
            n = len(listed[k])
            rows["id"] += [ids[k].as_py()] * n
            rows["tag"] += [tags[k].as_py()] * n
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
            {"key": pa.int64(), "id": pa.int64(), "tag": pa.int32(), "begin": pa.int64(), "content": pa.binary()}))


def _sorted_windows(length: int) -> Callable:
    def repeats(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        key, ids, tags, begin = (table.column(k).to_numpy() for k in range(4))
        content = table.column(4).to_pylist()
        size = np.array([len(x) for x in content])
        data = np.frombuffer(b"".join(content) + bytes(8), np.uint8)
        windows = size - length + 1
        own = P.owners(windows)
        within = P.ranges(np.zeros(len(size), np.int64), windows)
        order, cell = deep_shallow_sort(data, (np.cumsum(size) - size)[own] + within, key[own], length)
        own, start = own[order], begin[own[order]] + within[order]
        order, repeated = _earliest(ids[own], tags[own], start, cell)
        own, start = own[order[repeated]], start[order[repeated]]
        return pa.RecordBatch.from_pydict(_spans(ids[own], tags[own], start, start + length))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            # Rows come in order of key; what is held ends with a whole key.
            key = batch.column(0).to_numpy()
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if held and (done or key[0] != held[-1].column(0)[-1].as_py()) and sum(x.nbytes for x in held) > P.CHUNK_BYTES:
                start = int(np.searchsorted(key, held[-1].column(0)[-1].as_py(), "right"))
                yield repeats([*held, batch.slice(0, start)])
                held, batch = [], batch.slice(start)
            held.append(batch)
        if held:
            yield repeats(held)

    return sort


def _removed(spans_at: int, text_at: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.large_binary())
            kept, counts = [], []
            for text, spans in zip(texts.to_pylist(), batch.column(spans_at).to_pylist()):
                text, parts, at, runs = text or b"", [], 0, 0
                for begin, end in sorted((x["begin"], x["end"]) for x in spans or ()):
                    if begin > at or not runs:
                        parts.append(text[at:begin])
                        runs += 1
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                counts.append((len(text), len(text) - len(kept[-1]), runs))
            n_bytes, n_removed, n_spans = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans))],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts earlier, too.

    Returns the columns of ``docs`` except the text, and ``kept`` (the
    remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes); columns of these names are replaced.  A null text counts as
    empty.  Rows without an id come before all others.  Rows that repeat an id
    are ordered by a hash of their text; repeats of a whole row are one
    document, so none of them loses anything to the others.
    """
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    rest = [c for c in docs.columns if c != text_col and c not in new]
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID)).alias("id"),
                       F.hash(text_col).alias("tag"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.struct(*rest).alias("row"))
    buckets = P.buckets(docs)
    found = docs.select("id", "tag", "text").mapInArrow(_anchored(length, buckets), P.packed_schema(6))
    span = "id long, tag int, begin long, end long"
    found = cut(P.exchanged(found).mapInArrow(_compared(length), f"{span}, key long"))

    texts = docs.repartition("id", "tag")  # dealt once and read by both joins
    listed = found.where("key is not null").groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "end", "key")).alias("listed"))
    excerpts = texts.join(listed, ["id", "tag"]).select("id", "tag", "text", "listed").mapInArrow(
        _excerpts, "key long, id long, tag int, begin long, content binary")
    repeats = excerpts.repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_windows(length), span)
    spans = found.where("key is null").drop("key").unionByName(repeats).groupBy("id", "tag").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))
    result = texts.join(spans, ["id", "tag"], "left").select("row", "text", "spans")
    schema = docs.select("row").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return result.mapInArrow(_removed(2, 1), schema).select("row.*", *new)
