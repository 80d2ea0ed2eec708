"""Near-duplicate embeddings by sorted projection passes.

In every pass distinct vectors are put in lexicographic order of their signs
under random projections, and each is compared with its next neighbours.
Projections start from the mean of a label's vectors, and larger or denser
labels get more passes.  Passes use other projections, and their verified pairs
are united.  Links are then counted within each class.  Copies of a vector share
its class and links, so they are compared only once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P
from cumulus.llm.components import connected_components, cut
from cumulus.llm.vectors import matrix, usable

#: Least number of passes, and the neighbours compared in each.
PASSES, WINDOW = 12, 48
#: Share of pairs at the limit that all passes may miss, as estimated for evenly spread vectors.
MISSED = 1e-3
#: Pairs are taken to be at this cosine from the label's mean at least; in denser labels most links have others beside them.
CENTRED = 0.9
#: Distinct vectors compared in one task when links are counted; larger classes are compared block by block.
BLOCK_VECTORS = 8_000


def passes(n: np.ndarray, spread: np.ndarray, least: float) -> np.ndarray:
    """Passes for labels with ``n`` distinct vectors whose mean squared distance from their mean is ``spread``."""
    differ = np.arccos(np.clip(1 - (1 - least) / np.maximum(spread, 1e-9), CENTRED, 1)) / np.pi
    # Two vectors come within a window when they agree in the signs that tell windows apart.
    together = (1 - differ) ** (1 + np.log2(np.maximum(n / WINDOW, 1)))
    return np.maximum(PASSES, np.ceil(np.log(MISSED) / np.log1p(-np.minimum(together, 0.999)))).astype(np.int64)


def _summed(length: int) -> Callable:
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, own = np.unique(batch.column("label").to_numpy(), return_inverse=True)
            sums = np.zeros((len(label), length))
            np.add.at(sums, own, unit(matrix(batch.column("vector"), length)))
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(np.bincount(own, minlength=len(label))), pa.array(list(sums), pa.list_(pa.float64()))],
                                             ["label", "n", "total"])

    return total


def label_means(points: DataFrame, length: int) -> DataFrame:
    """(label, n, centre): the number of vectors and the mean of their directions."""
    sums = points.select("label", "vector").mapInArrow(_summed(length), "label long, n long, total array<double>")
    means = sums.select("label", "n", F.posexplode("total")).groupBy("label", "pos").agg(
        F.sum("n").alias("n"), (F.sum("col") / F.sum("n")).alias("mean"))
    return means.groupBy("label").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "mean"))).getField("mean").alias("centre"))


def _hashed(length: int, least: float) -> Callable:
    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(62, -1, -1, dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            centre = matrix(batch.column("centre"), length)
            data = unit(matrix(batch.column("vector"), length)) - centre
            turns = passes(batch.column("n").to_numpy(), 1 - (centre**2).sum(1), least)
            for k in range(turns.max()):
                own = np.flatnonzero(turns > k)
                above = data[own] @ np.random.default_rng([17, k]).standard_normal((length, 63)) > 0
                some = batch.select(["id", "vector", "label"]).take(pa.array(own))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(np.full(len(own), k, np.int32)), pa.array(above @ weights)],
                                                 ["id", "vector", "label", "pass", "place"])

    return signs


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of very large or small numbers stay in range
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _neighbours(length: int, least: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if before is None else pa.concat_tables([before, rows]).combine_chunks()
            ids, label, turn = (rows.column(c).to_numpy() for c in ("id", "label", "pass"))
            data, root = unit(matrix(rows.column("vector").combine_chunks(), length)), np.arange(len(ids))
            for k in range(1, min(WINDOW, len(ids) - 1) + 1):
                near = (label[:-k] == label[k:]) & (turn[:-k] == turn[k:]) & (np.einsum("ij,ij->i", data[:-k], data[k:]) >= least)
                root = P.unite(root, np.flatnonzero(near), np.flatnonzero(near) + k)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
            before = rows.slice(max(0, len(rows) - WINDOW))

    return compare


def _counted(length: int, least: float) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        data, ids = unit(matrix(rows.column("vector").combine_chunks(), length)), rows.column("id").to_numpy()
        place = [rows.column(c).to_numpy() for c in ("component", "i", "j")]
        own, copies = (rows.column(c).to_numpy() for c in ("own", "copies"))
        mark, links = rows.column("mark").to_numpy(), np.zeros(len(ids), np.int64)
        at = P.runs(*place)
        for a, b in zip(at[:-1], at[1:]):
            first = a + np.flatnonzero(own[a:b] == place[1][a])
            second = a + np.flatnonzero(own[a:b] == place[2][a])
            for k in range(0, len(first), 1000):
                some = first[k : k + 1000]
                linked = (data[some] @ data[second].T >= least) & (ids[some][:, None] != ids[second])
                links[some] += linked @ copies[second]
                if place[1][a] != place[2][a]:
                    links[second] += copies[some] @ linked
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(mark), pa.array(links)], ["id", "mark", "others"])

    return count


def similar_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null and their cosine
    is ``least`` or more.  ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vector of that id.  Passes can miss a link between two classes, never
    make one up.  Rows without a label or a usable vector have no links; rows
    without an id have none either, a null component, and are kept.  An id that
    repeats has the links of all its vectors and the smallest of their classes.
    """
    rows, length = usable(vectors.withColumn("__label", F.xxhash64(label_col)).where(F.col(label_col).isNotNull()), id_col, vector_col, "__label")
    rows = rows.withColumnRenamed("__label", "label").dropDuplicates(["id", "vector", "label"])
    # Tells vectors apart where an id repeats.
    mark = F.xxhash64("label", "vector").alias("mark")
    points = rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    placed = points.join(label_means(points, length), "label").select("id", "vector", "label", "n", "centre")
    dealt = placed.mapInArrow(_hashed(length, least), placed.select("id", "vector", "label").schema.add("pass", "integer").add("place", "long"))
    order = ["pass", "label", "place", "id"]
    links = dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(length, least), "a long, b long")
    classes = cut(connected_components(links))

    blocks = classes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = points.join(classes.join(blocks, "component"), F.col("id") == F.col("node")).withColumn(
        "own", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
    pairs = members.select("id", "vector", mark, "copies", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "id", "vector", "mark", "copies", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    counts = pairs.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(
        _counted(length, least), "id long, mark long, others long").groupBy("id", "mark").agg(F.sum("others").alias("others"))
    # Every distinct vector with a link or a copy, then all rows that have it.
    linked = points.select("id", mark, "copies").join(classes.withColumnRenamed("node", "id"), "id", "left").join(counts, ["id", "mark"], "left").where(
        "copies > 1 or component is not null").select("mark", F.coalesce("component", "id").alias("component"),
                                                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select(F.col("id").alias("node"), mark).join(linked, "mark").groupBy("node").agg(
        F.min("component").alias("component"), F.sum("n_links").alias("n_links"))
    own = F.col(id_col)
    return vectors.select(own.cast("long").alias(id_col)).join(found, own == F.col("node"), "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).alias("component_id"),
        F.coalesce(own == F.col("component"), F.lit(True)).alias("kept"))
