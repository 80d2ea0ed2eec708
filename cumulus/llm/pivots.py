"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest *pivots*.  Every block of
vectors keeps an inverted file per pivot: the pivot's place in each vector's
order.  A query adds up how far places differ from its own (the footrule
distance), and the vectors with the smallest sums are ranked by their true
distance.  Copies of a vector are indexed once, with their smallest ids, so that
they can't crowd out others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm import packed as P
from cumulus.llm.vectors import matrix, usable

#: Distinct vectors drawn as pivots, by a hash of the vector, and how many of the nearest are kept in order.
PIVOTS, ORDERED = 256, 32
#: Share of a block that is ranked by true distance, and the least number of vectors.
RERANKED, RERANKED_LEAST = 0.2, 500
#: Components of the vectors in a block, which bounds a task's memory, and queries that one task answers, batch by batch.
BLOCK_COMPONENTS, BLOCK_QUERIES = 1_000_000, 40_000


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Inverted files: for every pivot (row) its place in the order of every vector, ORDERED if beyond."""
    kept = min(ORDERED, len(pivots))
    near = np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :kept]
    files = np.full((len(vectors), len(pivots)), kept, np.int16)
    np.put_along_axis(files, near, np.arange(kept, dtype=np.int16)[None], 1)
    return np.ascontiguousarray(files.T)


class Block:
    """The index of a block: inverted files over distinct vectors, each with the ids of its copies."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray):
        lists = rows.column("ids").combine_chunks()
        self.pivots, self.data = pivots, matrix(rows.column("vector").combine_chunks(), pivots.shape[1])
        self.ids, self.at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        self.second = self.at[:-1] + (np.diff(self.at) > 1)
        self.files = np.concatenate([places(self.data[k : k + 2000], pivots) for k in range(0, len(self.data), 2000)], axis=1)
        self.kept = min(ORDERED, len(pivots))
        self.missing = (self.kept - self.files).sum(0, dtype=np.int32)
        self.reranked = min(len(self.data), max(RERANKED_LEAST, int(RERANKED * len(self.data))))

    def nearest(self, query: int, point: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows found; ``own`` has the pivots' places in the query's order."""
        footrule = self.missing.copy()
        for pivot in np.flatnonzero(own < self.kept):
            file = self.files[pivot]
            footrule += np.abs(file - own[pivot]) - (self.kept - file)
        near = np.argpartition(footrule, self.reranked - 1)[: self.reranked]
        least = np.where(self.ids[self.at[near]] == query, self.ids[self.second[near]], self.ids[self.at[near]])
        near, least = near[least != query], least[least != query]
        distance = np.sqrt(((self.data[near] - point) ** 2).sum(1))
        # The k nearest rows are copies of the k nearest vectors, each placed by its smallest id.
        best = np.lexsort((least, distance))[:k]
        copies = self.at[near[best] + 1] - self.at[near[best]]
        others, distance = self.ids[P.ranges(self.at[near[best]], copies)], np.repeat(distance[best], copies)
        others, distance = others[others != query], distance[others != query]
        best = np.lexsort((others, distance))[:k]
        return others[best], distance[best]


def _searched(pivots: np.ndarray, k: int) -> Callable:
    def answers(index: Block, queries: pa.RecordBatch) -> pa.RecordBatch:
        asked, points = queries.column("ids").flatten().to_numpy(), matrix(queries.column("vector"), pivots.shape[1])
        found = [index.nearest(*query, k) for query in zip(asked, points, places(points, pivots).T)]
        columns = [np.repeat(asked, [len(ids) for ids, _ in found]), *map(np.concatenate, zip(*found))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first, then its queries."""
        current, held, index = None, [], None
        for batch in batches:
            block, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asked"))
            at = P.runs(block, asked)
            for a, b in zip(at[:-1], at[1:]):
                if not asked[a]:
                    if block[a] != current:
                        current, held, index = block[a], [], None
                    held.append(batch.slice(a, b - a))
                elif block[a] == current:
                    if index is None:
                        index, held = Block(pa.Table.from_batches(held), pivots), []
                    yield answers(index, batch.slice(a, b - a))

    return run


def nearest(vectors: DataFrame, asked: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``asked`` is true, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    distance); ties go to the smaller id.  All rows with another id are
    candidates.  Rows that ``vectors.usable`` leaves out take no part, as
    queries neither.  Rows that repeat an id and vector count once.
    """
    rows, length = usable(vectors.withColumn("__asked", F.coalesce(asked, F.lit(False))), id_col, vector_col, "__asked")
    rows, repeated = rows.dropDuplicates(["id", "vector"]), rows
    copies = Window.partitionBy("vector").orderBy("id")
    # A query's own id may be among a vector's copies, so one more than k are kept.
    points = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    mark = F.xxhash64("vector")
    marks = repeated.select(mark.alias("mark")).distinct()
    lowest = [r.mark for r in marks.orderBy("mark").limit(PIVOTS).collect()]
    drawn = repeated.where(mark.isin(lowest)).select("vector").distinct().orderBy(mark, "vector").limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in drawn], float).reshape(-1, length)
    blocks, parts = 1 + marks.count() * length // BLOCK_COMPONENTS, 1 + repeated.where("__asked").count() // BLOCK_QUERIES
    own = F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(blocks))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other")
    data = points.select("ids", "vector", F.lit(False).alias("asked"), own.alias("own"), every(parts)).select(
        "ids", "vector", "asked", (F.col("own") * parts + F.col("other")).alias("block"))
    queries = rows.where("__asked").select(F.array("id").alias("ids"), "vector", F.lit(True).alias("asked"), part.alias("own"), every(blocks)).select(
        "ids", "vector", "asked", (F.col("other") * parts + F.col("own")).alias("block"))
    found = data.unionByName(queries).repartition("block").sortWithinPartitions("block", "asked").mapInArrow(_searched(pivots, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
