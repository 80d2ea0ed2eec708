"""Jaccard join of documents over their word shingles.

The join is exact.  It finds candidates by set size:

- *light* sets are few words long: all their subsets that a partner may share
  are enumerated, and two sets that share one meet under its hash;
- *heavy* sets would have too many subsets: their shingles are dealt into
  numbered parts, each part is posted in an inverted list, and the lists are
  scanned.  There is one part more than linked sets can differ in shingles,
  so linked sets agree in a part.

``light_limit`` draws the boundary where enumeration begins to cost more keys
than posting.  Sets that meet form clusters, and within a cluster shared
shingles are counted until no link between two classes can be left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P
from cumulus.llm.components import connected_components, cut

#: Heavy size classes grow by this factor.
CLASS_GROWTH = 1.4
#: Shingles of the sets compared in one task; larger clusters are compared block by block.
BLOCK_SHINGLES = 4_000_000
_FACTORS = P.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_POSTING, _LINK, _SIZE = range(3)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within the text, and their number per text."""
    word, n = P.words(data, offsets)
    begin = np.cumsum(n) - n
    per_text = np.where(n == 0, 0, np.maximum(1, n - width + 1))
    at, end = P.ranges(begin, per_text), np.repeat(begin + n, per_text)
    found = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < end
        found[inside] += word[at[inside] + k] * _FACTORS[k]
    found = P.mix(found)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    for a, b in zip(bounds[:-1], bounds[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][per_text > 0]] = True
    return found[new], np.add.reduceat(np.append(new, False).astype(np.int64), bounds[:-1]) * (per_text > 0)


def spare(size: int, percent: int) -> int:
    """Shingles of a set of this size that a linked set may lack."""
    return size * (100 - percent) // 100


def differing(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles in which a set of this size differs from a linked one at most."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def parts(top: int, percent: int) -> int:
    """Parts for a class whose larger sets have at most ``top`` shingles: some more than they can differ in."""
    differ = 2 * top * (100 - percent) // (100 + percent)
    return differ + 4 + differ // 8


@lru_cache
def light_limit(percent: int) -> int:
    """The largest set size for which enumerating subsets costs no more keys than posting parts twice."""
    size = 1
    while True:
        top = (size + 1) * 100 // percent
        if sum(comb(top, k) for k in range(spare(top, percent) + 1)) > 2 * parts(top, percent):
            return size
        size += 1


@lru_cache
def classes(percent: int) -> np.ndarray:
    """First size of every heavy class; a linked pair spans two neighbouring classes at most."""
    first = [light_limit(percent) + 1]
    while first[-1] < 2**40:
        first.append(int(max(first[-1] * CLASS_GROWTH, first[-1] * 100 // percent)) + 1)
    return np.array(first)


def light_keys(sets: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of all subsets that a linked set may share, for equally large sets (one a row)."""
    size, total, keys = sets.shape[1], sets.sum(1, dtype=np.uint64), []
    for k in range(spare(size, percent) + 1):
        without = np.array(list(combinations(range(size), k)), int).reshape(comb(size, k), k)
        rest = total[:, None] - sets[:, without].sum(2, dtype=np.uint64)
        keys.append(P.mix(rest + _FACTORS[size - k]))
    return np.concatenate(keys, 1)


def heavy_keys(hashes: np.ndarray, values: np.ndarray, sizes: np.ndarray, group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of every set under its size class ``group``, and the sets they belong to."""
    shape = {int(g): parts(int(classes(percent)[g + 1]) - 1, percent) for g in np.unique(group)}
    n_parts = np.array([shape[int(g)] for g in group], np.int64)
    own = P.owners(sizes)
    part = ((hashes >> np.uint64(32)) * n_parts.astype(np.uint64)[own]) >> np.uint64(32)
    bounds = P.runs(own, part)
    at, held = bounds[:-1], np.diff(bounds)
    salt = lambda g, p: P.mix((g.astype(np.uint64) << np.uint64(40)) + p.astype(np.uint64) + np.uint64(1))
    keys, owner = P.mix(np.add.reduceat(values, at) ^ salt(group[own[at]], part[at])), own[at]
    # Many texts share a shingle or have an empty part, so small parts say
    # little.  Linked sets agree in more parts than ``spare_parts``; each set leaves
    # out so many of its smallest, and the largest part they agree in stays.
    spare_parts = n_parts - differing(sizes, percent) - 1
    filled = np.bincount(owner, minlength=len(sizes))
    order = np.lexsort((keys, held, owner))
    place = (n_parts - filled - np.cumsum(filled) + filled)[owner] + np.arange(len(order))
    posted = order[place >= spare_parts[owner]]
    more = [(keys[posted], owner[posted])]
    for k in np.flatnonzero(n_parts - filled > spare_parts):
        empty = np.setdiff1d(np.arange(n_parts[k]), part[at][owner == k].astype(np.int64))
        more.append((salt(np.full(len(empty), group[k]), empty), np.full(len(empty), k)))
    return tuple(np.concatenate(x) for x in zip(*more))


def candidate_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, set) so that any two linked sets have a key in common."""
    values, begin, limit = P.mix(hashes), np.cumsum(sizes) - sizes, light_limit(percent)
    keys, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, limit * 100 // percent + 1):
        if len(own := np.flatnonzero(sizes == size)):
            found = light_keys(values[begin[own][:, None] + np.arange(size)], percent)
            keys.append(found.ravel())
            owner.append(np.repeat(own, found.shape[1]))
    group = np.searchsorted(classes(percent), sizes, "right") - 1
    partner = np.searchsorted(classes(percent), sizes * 100 // percent, "right") - 1
    for own, at in ((np.flatnonzero(group >= 0), group), (np.flatnonzero((group >= 0) & (partner > group)), partner)):
        if len(own):
            take = P.ranges(begin[own], sizes[own])
            found, of = heavy_keys(hashes[take], values[take], sizes[own], at[own], percent)
            keys.append(found)
            owner.append(own[of])
    return np.concatenate(keys), np.concatenate(owner)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest id, and links from the other ids to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    at = P.runs(keys)
    least = np.repeat(ids[at[:-1]], np.diff(at))
    links = np.unique(np.stack([ids, least], 1)[ids != least], axis=0)
    return keys[at[:-1]], ids[at[:-1]], links[:, 0], links[:, 1]


def _posted(width: int, percent: int, buckets: int) -> Callable:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sent() -> Iterator[pa.RecordBatch]:
            keys, ids, a, b = _stars(*(np.concatenate(x) for x in zip(*held)))
            for kind, where, columns in ((_POSTING, keys, (keys, ids)), (_LINK, a, (a, b))):
                if len(where):
                    yield P.pack((where.astype(np.uint64) % np.uint64(buckets)).astype(np.int64) * 3 + kind, *columns, np.zeros(len(where), np.uint64))

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in P.text_chunks(batch.column(1)):
                hashes, sizes = shingles(data, offsets, width)
                own = ids[first : first + len(sizes)]
                whole = np.zeros(len(sizes), np.uint64)
                whole[sizes > 0] = np.add.reduceat(P.mix(hashes), (np.cumsum(sizes) - sizes)[sizes > 0]) if len(hashes) else 0
                yield P.pack(own % buckets * 3 + _SIZE, own, sizes.astype(np.int64), whole)
                keys, owner = candidate_keys(hashes, sizes, percent)
                held.append((keys, own[owner]))
                n += len(keys)
                if n >= P.FLUSH_ENTRIES:
                    yield from sent()
                    held, n = [], 0
        if held:
            yield from sent()

    return post


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of every inverted list; links and sizes found earlier pass through."""
    for bucket, a, b, c in P.unpack(batches, np.uint64, np.int64, np.uint64):
        kind = bucket % 3
        if kind == _POSTING:
            _, _, a, b = _stars(a, b)
        c = c.view(np.int64) if kind == _SIZE else np.zeros(len(a), np.int64)
        yield pa.RecordBatch.from_pydict({"kind": np.full(len(a), _SIZE if kind == _SIZE else _LINK, np.int32), "a": a.view(np.int64), "b": b, "c": c})


def classes_of_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its class, where classes join linked sets.

    Scans inverted lists for one set at a time.  Sets of the largest class
    need no scan of their own: a link to another class is found from there.
    """
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner = P.owners(sizes).astype(np.int32)[order]
    at = P.runs(every[order])
    del every
    slot = np.empty(len(order), np.int32)
    slot[order] = P.owners(np.diff(at))
    del order
    begin, length, first = at[:-1], np.diff(at), np.cumsum(sizes) - sizes
    label, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        members = np.bincount(label, minlength=len(sets))
        left = np.flatnonzero(waiting & (label != members.argmax()))
        if not len(left):
            return label
        x = left[0]
        waiting[x] = False
        lists = slot[first[x] : first[x] + sizes[x]]
        lists = lists[length[lists] > 1]
        shared = np.bincount(owner[P.ranges(begin[lists], length[lists])], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes[x] + sizes - shared)
        linked[x] = True
        joined = np.zeros(len(sets), bool)
        joined[label[linked]] = True
        label[joined[label]] = np.flatnonzero(joined)[0]


def _verified(width: int, percent: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, key = [], [], None

        def links() -> pa.RecordBatch:
            root = classes_of_sets(sets, percent)
            return pa.RecordBatch.from_pydict({"a": np.array(ids), "b": np.array(ids)[root]})

        for batch in batches:
            at = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for first, data, offsets in P.text_chunks(batch.column(4)):
                hashes, sizes = shingles(data, offsets, width)
                for k, found in enumerate(np.split(hashes, np.cumsum(sizes)[:-1]), first):
                    if at[k] != key and ids:
                        yield links()
                        ids, sets = [], []
                    key = at[k]
                    ids.append(batch.column(3)[k].as_py())
                    sets.append(found.copy())
        if ids:
            yield links()

    return verify


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A document's set holds its distinct shingles of ``width`` words; a shorter
    text is one shingle, and a null or blank text an empty set, linked with
    nothing.  Two documents link when their sets' Jaccard similarity is
    ``percent`` hundredths or more.  Rows that repeat an id count as one
    document for links and keep their own sizes.  Rows without an id have no
    links and a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known, n = docs.where("id is not null"), P.buckets(docs)
    posted = known.mapInArrow(_posted(width, percent, n), P.packed_schema(3))
    met = cut(P.exchanged(posted).mapInArrow(_met, "kind int, a long, b long, c long"))
    sizes = met.where(F.col("kind") == _SIZE).select(F.col("a").alias("id"), F.col("b").alias("n_shingles"), F.col("c").alias("whole"))

    # Equal sets are one set from here on; the first document stands for them.
    equal = sizes.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("id").alias("first"))
    copies = sizes.where("n_shingles > 0").join(equal, ["whole", "n_shingles"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(met.where(F.col("kind") == _LINK).select("a", "b"))
    members = equal.join(clusters, F.col("first") == F.col("node")).select("first", "component", "n_shingles")
    blocks = members.groupBy("component").agg(
        F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("n > 1")
    dealt = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("first"), "blocks").cast("int")).select(
        "first", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    compared = dealt.join(known, F.col("first") == F.col("id")).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text")
    links = compared.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(
        _verified(width, percent), "a long, b long")
    found = connected_components(links.unionByName(copies))
    missing = docs.where("id is null").mapInArrow(_counted(width), "n_shingles long").select(
        F.lit(None).cast("long").alias(id_col), "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return sizes.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")).unionByName(missing)


def _counted(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in P.text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"n_shingles": shingles(data, offsets, width)[1].astype(np.int64)})

    return count
