"""Derived counts, ratios and lags on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cumulus.functions.measures import (active_cases, daily_growth, positivity,
                                        presumed_recovered, weekly_growth)
from cumulus.operators.facts import add_lags
from cumulus.operators import measures as M

PRESUMED = [
    # confirmed, lag_21_confirmed, recovered, deaths, probably_recovered, active
    (100, 60, 30, 5, 25, 40),
    (100, 20, 30, 5, 0, 65),
    (50, 60, 30, 5, 15, 0),
    (10, 0, 12, 1, 0, -3),
]


@pytest.mark.parametrize("row", PRESUMED)
def test_presumed_recoveries(spark, row):
    c, l21, r, d, pr, act = row
    df = spark.createDataFrame([(c, l21, r, d)], "c long, l long, r long, d long")
    out = df.select(presumed_recovered(F.col("l"), F.col("c"), F.col("r"), F.col("d")).alias("p")) \
        .select("p", active_cases(F.lit(c), F.lit(d), F.lit(r), F.col("p")).alias("a")).first()
    assert (out.p, out.a) == (pr, act)
    assert c == out.a + d + r + out.p


def test_lags_count_rows_and_fill_nulls(spark):
    df = spark.createDataFrame([("A", 0, None), ("A", 1, 5), ("A", 5, 7)], "k string, t int, v long")
    out = add_lags(df, ["v"], [1], ["k"], "t").orderBy("t").collect()
    assert [r.lag_1_v for r in out] == [0, 0, 5]


def test_growth_is_a_ratio_of_sums(spark):
    df = spark.createDataFrame([(20, 10), (90, 90)], "m long, l long")
    got = df.agg(daily_growth(F.sum("m"), F.sum("l")).alias("g")).first().g
    assert math.isclose(got, 0.1)


def test_growth_of_zero_base_is_zero_and_weekly_root(spark):
    df = spark.createDataFrame([(5, 0, 128, 1)], "m long, l long, w long, lw long")
    row = df.select(daily_growth(F.col("m"), F.col("l")).alias("d"),
                    weekly_growth(F.col("w"), F.col("lw")).alias("w")).first()
    assert row.d == 0.0
    assert math.isclose(row.w, 1.0)


def test_weekly_growth_of_negative_ratio_is_null(spark):
    df = spark.createDataFrame([(-5, 10)], "m long, l long")
    assert df.select(weekly_growth(F.col("m"), F.col("l")).alias("w")).first().w is None


def test_positivity_of_the_last_day(spark):
    df = spark.createDataFrame([(15, 10, 150, 100), (15, 10, 100, 100)], "c long, lc long, t long, lt long")
    out = df.select(positivity(F.col("c") - F.col("lc"), F.col("t") - F.col("lt")).alias("p")).collect()
    assert math.isclose(out[0].p, 0.1) and out[1].p is None


def test_measures_group_hot_slice(spark):
    """A slice holding most rows aggregates like any other."""
    base = {c: 1 for c in M.GROWTH_INPUTS + M.POSITIVITY_INPUTS}
    rows = []
    for i in range(200):
        r = dict(base, country_group="" if i % 10 else "G", date=dt.date(2021, 1, 1 + i % 3))
        rows.append(r)
    df = spark.createDataFrame(rows)
    out = {r.country_group: r for r in M.growth(df, ["country_group"]).collect()}
    assert set(out) == {"", "G"}
    assert out[""].growth_day_active == 0.0
