"""Test estimates and gap filling on small series built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cumulus.operators.feed import estimate_tests
from cumulus.operators.gapfill import forward_fill, geometric_interior, relative_change

_ = None

# (total_tests per row, expected announced, tested, extrapolated, is_extrapolated)
CASES = {
    "both_ends_and_interior": ([_, _, 10, _, 40, _, _, 46, _],
                               [0, 0, 10, 10, 40, 40, 40, 46, 46],
                               [0, 0, 10, 25, 40, 42, 44, 46, 48],
                               [0, 0, 0, 15, 0, 2, 4, 0, 2],
                               [1, 1, 0, 1, 0, 1, 1, 0, 1]),
    "backward_extrapolation": ([_, _, 100, 110], [0, 0, 100, 110], [80, 90, 100, 110],
                               [80, 90, 0, 0], [1, 1, 0, 0]),
    "one_observation": ([_, 5, _], [0, 5, 5], [0, 5, 5], [0, 0, 0], [1, 0, 1]),
    "no_observation": ([_, _], [0, 0], [0, 0], [0, 0], [1, 1]),
    "ties_round_to_even": ([1, _, 4, _], [1, 1, 4, 4], [1, 2, 4, 6], [0, 1, 0, 2], [0, 1, 0, 1]),
    "falling_series": ([9, 5, _, _], [9, 5, 5, 5], [9, 5, 1, 0], [0, 0, -4, -5], [0, 0, 1, 1]),
    "zero_means_missing": ([10, 0, 30], [10, 10, 30], [10, 20, 30], [0, 10, 0], [0, 1, 0]),
}


def _series(spark, values, step_days=1):
    start = dt.date(2021, 1, 1)
    rows = []
    for i, v in enumerate(values):
        # Uneven spacing: the axis is the row position, not the calendar.
        day = start + dt.timedelta(days=i * (step_days + 1) + (i % 2))
        rows.append(("X", day, None if v is None else float(v)))
    df = spark.createDataFrame(rows, "code string, date date, total double")
    return df.withColumn("reported", F.coalesce("total", F.lit(0.0))).drop("total")


@pytest.mark.parametrize("case", sorted(CASES))
def test_estimate_cases(spark, case):
    totals, announced, tested, extrapolated, flag = CASES[case]
    out = estimate_tests(_series(spark, totals), ["code"], "date").orderBy("date").collect()
    assert [r.tested_announced for r in out] == announced
    assert [r.tested for r in out] == tested
    assert [r.tested_extrapolated for r in out] == extrapolated
    assert [r.tested_is_extrapolated for r in out] == flag
    for r in out:
        assert r.tested == r.tested_announced + r.tested_extrapolated


def test_estimate_independent_of_spacing_and_partitioning(spark):
    totals = CASES["both_ends_and_interior"][0]
    a = estimate_tests(_series(spark, totals, 1), ["code"], "date").orderBy("date").collect()
    b = estimate_tests(_series(spark, totals, 5).repartition(3), ["code"], "date").orderBy("date").collect()
    assert [r.tested for r in a] == [r.tested for r in b]


def test_forward_fill_stays_within_its_group(spark):
    series = {"north": [7, None, None, 2, None], "south": [None, None], "west": [None, 5], "east": [None, 1, None, None, None, 9, None]}
    rows = [(g, day, v) for g, values in series.items() for day, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(4)
    out = {}
    for r in df.select("g", "i", forward_fill(F.col("v"), ["g"], "i").alias("f")).orderBy("i").collect():
        out.setdefault(r.g, []).append(r.f)
    assert out == {"north": [7, 7, 7, 2, 2], "south": [None, None], "west": [None, 5], "east": [None, 1, 1, 1, 1, 9, 9]}


def test_geometric_interior_only(spark):
    df = spark.createDataFrame([("X", i, v) for i, v in enumerate([None, 10.0, None, None, 80.0, None])],
                               "k string, i int, y double")
    out = geometric_interior(df, ["k"], "i", "y", out="g").orderBy("i").collect()
    got = [r.g for r in out]
    assert got[0] is None and got[5] is None
    for x, want in zip(got[1:5], [10, 20, 40, 80]):
        assert math.isclose(x, want, rel_tol=1e-12)


def test_geometric_treats_zero_as_missing(spark):
    df = spark.createDataFrame([("X", i, v) for i, v in enumerate([4.0, 0.0, 16.0])],
                               "k string, i int, y double")
    out = geometric_interior(df, ["k"], "i", "y", out="g").orderBy("i").collect()
    assert math.isclose(out[1].g, 8.0, rel_tol=1e-12)


def test_relative_change(spark):
    df = spark.createDataFrame([("X", i, v) for i, v in enumerate([None, 2.0, None, 4.0, None])],
                               "k string, i int, f double")
    out = df.select("i", relative_change(F.col("f"), ["k"], "i").alias("c")).orderBy("i").collect()
    assert [r.c for r in out] == [None, None, 0.0, 1.0, 0.0]


def test_relative_change_zero_base_is_null(spark):
    df = spark.createDataFrame([("X", 0, 0.0), ("X", 1, 5.0)], "k string, i int, f double")
    out = df.select("i", relative_change(F.col("f"), ["k"], "i").alias("c")).orderBy("i").collect()
    assert out[1].c is None
