"""Removal of repeated strings against a direct search, and the sort against Python's."""

import random

import numpy as np

from cumulus.llm.substrings import deep_shallow_sort, remove_repeats


def direct_search(rows, length):
    seen, out = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = True
            seen.add(data[p : p + length])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_removal_equals_direct_search(spark):
    rng = random.Random(5)
    letters = "abcdé \n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    shared = [text(n) for n in (70, 99, 100, 101, 130, 400, 3000)]
    rows = [(-5, None), (0, ""), (1, "x" * 99), (2, "x" * 350), (3, "ab" * 300), (4, "ba" * 60)]
    for i in range(10, 150):
        parts = [text(rng.randrange(200)), rng.choice(shared), text(rng.randrange(50)), rng.choice(shared)]
        if rng.random() < 0.5:
            k = rng.randrange(len(parts[1]))
            parts[1] = parts[1][:k] + "#" + parts[1][k + 1 :]
        rows.append((i * 37 % 1009, "".join(parts)))
    docs = spark.createDataFrame([("n", i, t) for i, t in rows], "n_bytes string, doc_id long, text string").repartition(5)
    got = remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == direct_search(rows, 100)


def test_repeated_rows_and_missing_ids(spark):
    a, b = "first " * 40, "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, b), (1, b), (None, b), (2, a)], "doc_id long, text string")
    got = remove_repeats(docs).select("doc_id", "n_removed").collect()
    kept_of_2 = len(direct_search([(2, a)], 100)[0][4])
    assert sorted(map(tuple, got), key=str) == sorted([(1, len(b)), (1, len(b)), (2, len(a) - kept_of_2), (None, 0)], key=str)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_sort_equals_comparing_whole_strings():
    rng = np.random.default_rng(1)
    stem = rng.integers(0, 3, 400)
    data = np.concatenate([np.where(rng.random(400) < 0.01, 250, stem) for _ in range(12)] + [np.zeros(8)]).astype(np.uint8)
    starts, group = np.arange(0, 12 * 400 - 60), np.arange(12 * 400 - 60) % 3
    order, cell = deep_shallow_sort(data, starts, group, 60)
    string = [(group[k], data[starts[k] : starts[k] + 60].tobytes()) for k in order]
    assert string == sorted(string)
    assert all((cell[k] == cell[k + 1]) == (string[k] == string[k + 1]) for k in range(len(string) - 1))
