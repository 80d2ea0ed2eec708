"""The join against comparing every pair of sets."""

import random
import re

import pytest

from cumulus.llm.ngram_join import similar_documents


def brute_force(rows, width, percent):
    sets = {}
    for k, (i, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(rows[a][0]), find(rows[b][0])
                root[max(x, y)] = min(x, y)
    return sorted((i, len(sets[k]), find(i)) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize("width,percent", [(4, 85), (1, 80), (5, 80)])
def test_join_equals_comparing_all_pairs(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{k}" for k in range(4000)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "one two"), (7, "É one"), (8, "é one")]
    for size in [*range(1, 40), 60, 100, 170, 400, 1500]:
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(1 + max(1, size // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.5:
                copy += rng.choices(words, k=rng.randrange(1 + size // 6))
            rows.append((len(rows) * 7 % 1009, rng.choice(" \n").join(copy)))
    rows += rows[20:25]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, component string")
    got = similar_documents(docs, width=width, percent=percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width, percent)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect()), key=str) == [(3, 2, 3), (None, 2, None)]
