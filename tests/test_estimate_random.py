"""Test estimates of random sparse series against a plain NumPy version."""

import datetime as dt
import random

import numpy as np

from cumulus.operators.feed import estimate_tests


def _expected(values):
    """Announced, tested and flag per row, computed row by row with NumPy."""
    y = [v if v not in (None, 0) else None for v in values]
    obs = [(i, v) for i, v in enumerate(y) if v is not None]
    announced, last = [], None
    for v in y:
        last = v if v is not None else last
        announced.append(0.0 if last is None else last)
    if len(obs) >= 2:
        xs = np.array([i for i, _ in obs], dtype=float)
        ys = np.array([v for _, v in obs], dtype=float)
        est = []
        for i, v in enumerate(y):
            if v is not None:
                e = v
            else:
                k = int(np.searchsorted(xs, i))
                lo, hi = (0, 1) if k == 0 else ((len(xs) - 2, len(xs) - 1) if k == len(xs) else (k - 1, k))
                e = (ys[hi] - ys[lo]) / (xs[hi] - xs[lo]) * (i - xs[lo]) + ys[lo]
            est.append(max(e, 0.0))
    else:
        est = announced
    tested = [int(np.round(e)) for e in est]
    ann = [int(np.round(a)) for a in announced]
    flags = [1 if v is None else 0 for v in y]
    return ann, tested, flags


def test_random_series_match_numpy(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for sid in range(60):
        n = rng.randint(1, 40)
        values, level = [], rng.randint(0, 50)
        for _ in range(n):
            level += rng.randint(-5, 40)
            r = rng.random()
            values.append(None if r < 0.5 else (0.0 if r < 0.6 else float(max(level, -3)) + rng.choice([0, 0.5, 0.25])))
        expected[sid] = _expected(values)
        start = dt.date(2021, 1, 1)
        gap = 0
        for i, v in enumerate(values):
            gap += rng.randint(1, 4)
            rows.append((sid, start + dt.timedelta(days=gap), 0.0 if v is None else v))
    df = spark.createDataFrame(rows, "sid int, date date, reported double").repartition(4)
    out = estimate_tests(df, ["sid"], "date").collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.sid, r.date)):
        got.setdefault(r.sid, ([], [], []))
        got[r.sid][0].append(r.tested_announced)
        got[r.sid][1].append(r.tested)
        got[r.sid][2].append(r.tested_is_extrapolated)
    for sid, (ann, tested, flags) in expected.items():
        assert got[sid] == (ann, tested, flags), sid
