"""Vector search and near-duplicate vectors against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm.pivots import nearest
from cumulus.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def made(spark, rng, n):
    """Clusters of near copies among random vectors, and rows that take no part."""
    centres = rng.standard_normal((40, 24))
    rows = []
    for i in range(n):
        x = centres[i % 40] + 0.12 * rng.random() * rng.standard_normal(24) if i % 3 else rng.standard_normal(24)
        rows.append((i, x.astype(np.float32).tolist(), int(i % 2), "x"))
    rows += [(n, rows[1][1], 1, "x"), (n + 1, rows[1][1], 1, "x"), (n + 2, rows[1][1], None, "x")]
    odd = [(9000, None, 1), (9001, [0.0] * 24, 1), (9002, [None] + [1.0] * 23, 1), (9003, [float("nan")] * 24, 1), (9004, [float("inf")] * 24, 1), (9100, [1.0], 1)]
    return rows, spark.createDataFrame(rows + [(*r, "x") for r in odd], SCHEMA)


def test_search_finds_most_of_the_nearest(spark):
    rows, table = made(spark, np.random.default_rng(1), 3000)
    data = np.array([r[1] for r in rows], float)
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    hits = 0
    assert sorted(got) == list(range(0, 3001, 100))
    for q, found in got.items():
        distance = np.sqrt(((data - data[q]) ** 2).sum(1))
        distance[q] = np.inf
        true = sorted(zip(distance, range(len(data))))[:10]
        assert [found[k] for k in range(1, 11)] == sorted(found.values())
        assert all(np.isclose(s, distance[i], rtol=1e-12) for s, i in found.values())
        hits += len(set(true) & set(found.values()))
    assert hits >= 0.9 * 10 * len(got)
    few = nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3]
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def recall(spark, data, asked):
    """Share of the 10 nearest rows, ties by id, that the search finds for some rows."""
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id").isin(asked)).collect()}
    true = set()
    for q in asked:
        distance = np.sqrt(((data - data[q]) ** 2).sum(1))
        distance[q] = np.inf
        true |= {(q, int(i)) for i in np.lexsort((np.arange(len(data)), distance))[:10]}
    return len(found & true) / len(true)


def test_pivots_differ_when_one_vector_has_many_copies(spark):
    data = np.random.default_rng(4).standard_normal((3000, 8))
    table = spark.createDataFrame([(x.tolist(),) for x in data], "vector array<double>")
    lowest = np.array(table.orderBy(F.xxhash64("vector")).first().vector)
    assert recall(spark, np.concatenate([data, np.tile(lowest, (300, 1))]), list(range(0, 3000, 100))) > 0.9


def test_copies_of_one_vector_are_found_and_crowd_out_none(spark):
    rng = np.random.default_rng(5)
    others = rng.standard_normal((3000, 8))
    near = others[0] + 0.05 * rng.standard_normal((60, 8))
    data = rng.permutation(np.concatenate([others, near, np.tile(others[0], (1500, 1))]))
    copies = np.flatnonzero((data == others[0]).all(1))
    beside = np.flatnonzero((np.abs(data - others[0]) < 0.3).all(1) & (data != others[0]).any(1))
    assert recall(spark, data, copies[::100].tolist()) == 1
    assert recall(spark, data, beside.tolist()) > 0.95


def test_classes_equal_comparing_all_pairs(spark):
    rows, table = made(spark, np.random.default_rng(2), 1200)
    data = np.array([r[1] for r in rows], float)
    data /= np.sqrt((data**2).sum(1, keepdims=True))
    label = np.array([-1 - k if r[2] is None else r[2] for k, r in enumerate(rows)])
    linked = (data @ data.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, True)
    root = np.arange(len(rows))
    for _ in range(50):
        root = np.array([root[own].min() for own in linked])
    expected = [(i, int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(rows))]
    expected += [(i, 0, i, True) for i in (9000, 9001, 9002, 9003, 9004, 9100)]
    assert sorted(map(tuple, similar_vectors(table).collect())) == expected
    assert similar_vectors(table.limit(0)).count() == 0


def test_copies_do_not_keep_near_vectors_apart(spark):
    """Pairs just above the limit are found although each vector has as many copies as neighbours are compared."""
    rng = np.random.default_rng(6)
    x, y = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(2, 0, 1)
    data = np.concatenate([x, 0.981 * x + np.sqrt(1 - 0.981**2) * y])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "i long, embedding array<double>")
    table = table.selectExpr("explode(transform(sequence(0, 47), c -> c * 6000 + i)) as vec_id", "embedding", "1 as label")
    assert similar_vectors(table).where("kept").count() == 3000


def test_links_are_counted_with_all_copies(spark):
    """A vector with very many copies takes no longer, and its neighbours count each copy."""
    x, near, far = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    copies = spark.range(10, 100_010).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, x)).alias("embedding"))
    table = copies.unionByName(spark.createDataFrame([(3, near), (4, far)], copies.schema)).withColumn("label", F.lit("a"))
    found = similar_vectors(table).groupBy("component_id", "n_links").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept"))
    assert sorted(map(tuple, found.collect())) == [(3, 100_000, 100_001, 1), (4, 0, 1, 1)]
