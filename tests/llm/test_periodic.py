"""Runs against trying every period at every place."""

import random
import zlib

import numpy as np

from cumulus.llm import periodic as R


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 4, (["a", "a", "b"] * 5 + ["c"]) * 6]
    for _ in range(500):
        words = rng.choices("abcdefgh"[: rng.randrange(1, 9)], k=rng.randrange(40))
        for _ in range(rng.randrange(4)):
            phrase = rng.choices([f"w{k}" for k in range(rng.choice([2, 3, 500]))], k=rng.choice([1, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 65, 100]))
            words += (phrase * 9)[: int(len(phrase) * rng.choice([2, 3.9, 4, 4.1, 6, 8.5]))] + rng.choices("abc", k=rng.randrange(3))
        texts.append(words)
    return texts


def test_runs_equal_trying_every_period():
    texts = made_up_texts()
    words = np.array([zlib.crc32(w.encode()) << 20 for t in texts for w in t], np.uint64)
    text, *runs = R.find_runs(words, np.array([len(t) for t in texts]))
    got = [[] for _ in texts]
    for k, *run in zip(text.tolist(), *(x.tolist() for x in runs)):
        got[k].append(tuple(run))
    assert got == [all_runs(t) for t in texts]


def test_collapsed_texts_and_the_longest_run(spark):
    texts = [None, "", " \n ", "one  two\tthree ", "No no no no no no no no.", "é ü é ü é ü é ü  x", " ".join(["a"] * 8 + ["b", "c"] * 8), "last"]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = sorted(R.collapse_runs(docs).collect())
    assert [r.collapsed for r in rows] == ["", "", "", "one two three", "No no no.", "é ü x", "a b c", "last"]
    assert [tuple(x) for r in rows for x in r.runs] == [(1, 6, 1), (0, 8, 2), (0, 8, 1), (8, 16, 2)]
    best = {r.doc_id: r for r in R.digests(R.collapse_runs(docs), "doc_id").collect()}
    assert (best[6].start, best[6].length, best[6].period, best[6].exponent_milli) == (0, 8, 1, 8000)
    assert best[0].n_runs == 0 and best[0].start is None and len(best[0].runs_sha256) == 64
    assert R.collapse_runs(docs.where("false")).count() == 0
