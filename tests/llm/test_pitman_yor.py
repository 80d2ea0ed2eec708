"""Language-model scores: exact counts and base, a proper distribution, gain on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm.pitman_yor import _entries, binomial, pair_scores, score_texts, seat


def test_scores(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(60)]
    follow = {w: rng.sample(words, 3) for w in words}

    def chain(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, chain(rng.randrange(3, 80))) for i in range(400)] + [(500, None), (501, ""), (502, "Never W1 seen"), (None, "w1"), (3, "w1 w2"), (3, "w1 w2")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    got = score_texts(docs, F.col("doc_id") < 300).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"]
    counts = Counter(w for i, t in rows if i is not None and i < 300 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                       round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if r.doc_id and 300 <= r.doc_id < 400]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_every_word_is_a_context_of_its_own(spark):
    """What follows a rare word is learnt however many words are more frequent."""
    frequent = " ".join(f"f{k}" for k in range(40_000))
    rows = [(i, frequent) for i in range(3)] + [(10 + i, f"rare{i % 50} partner{i % 50}") for i in range(100)]
    rows += [(1000 + i, f"rare{i} partner{i}") for i in range(50)] + [(2000 + i, f"rare{i} partner{(i + 1) % 50}") for i in range(50)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert all(got[1000 + i] > got[2000 + i] + 1 for i in range(50))


def test_a_pair_that_most_texts_repeat_is_added_up(spark):
    rows = [(i, "same words " * 500) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    entries = docs.selectExpr("text", "doc_id as row", "doc_id as id", "true as training").mapInArrow(
        _entries, "row long, id long, training boolean, context long, word long, n int")
    assert entries.count() == 40 * 4
    assert {r.n_tokens for r in score_texts(docs, F.lit(True)).collect()} == {1001}


def test_seating_follows_the_restaurant_process():
    rng = np.random.default_rng(0)
    customers, opening = np.full(20000, 12), np.full(20000, 2.0)
    tables = [1] * 20000
    for seated in range(1, 12):
        tables = [t + (rng.random() < 2 / (2 + seated - 0.75 * t)) for t in tables]
    seeds = rng.integers(0, 2**63, 20000).astype(np.uint64)
    assert abs(seat(customers, opening, seeds).mean() - np.mean(tables)) < 0.05


def test_binomial_draws():
    rng = np.random.default_rng(3)
    for n, p in ((2, 0.1), (60, 0.4), (500, 0.97), (500, 0.5)):
        got = binomial(np.full(40000, n), np.full(40000, p), rng.random(40000))
        assert got.min() >= 0 and got.max() <= n
        assert abs(got.mean() - n * p) < 5 * math.sqrt(n * p * (1 - p) / 40000)
        assert abs(got.var() / (n * p * (1 - p)) - 1) < 0.05


def test_probabilities_after_a_context_add_up_to_one(spark):
    rng = np.random.default_rng(1)
    count = rng.integers(0, 2, (30, 30)) * rng.integers(0, 90, (30, 30))
    count[np.arange(30), np.arange(30)] += 1
    # Word 30 is never seen; it stands for all others.
    pairs = [(c, w, int(count[c, w]) if w < 30 else 0) for c in range(30) for w in range(31)]
    scores, total, distinct = pair_scores(spark.createDataFrame(pairs, "context long, word long, n long"))
    sums = scores.groupBy("context").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect()
    assert (total, distinct, len(sums)) == (count.sum(), 30, 30)
    assert all(abs(r.p - 1) < 1e-9 for r in sums)
