"""Long rows of the fact come out of the last join complete; nothing moves or sorts them again."""

import datetime as dt

import pytest

from cumulus.operators import reshape
from cumulus.operators.quality import cumulative_decreases
from cumulus.operators.reshape import aligned_counts
from cumulus.plans import queries as Q
from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs


def above_the_last_join(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]


@pytest.mark.parametrize("columns", [(), ("country_group",)])
def test_fact_rows_are_not_moved(spark, sf0001, columns):
    top = above_the_last_join(DashboardBuild(RefreshInputs.from_folder(spark, sf0001)).fact_with(*columns))
    assert "Window" not in top and "Aggregate" not in top and "Repartition" not in top


def test_counts_of_days_and_locations_that_a_series_lacks(spark):
    wide = lambda days, *rows: spark.createDataFrame(rows, "province_state string, country_region string, lat double, long double, " + ", ".join(
        f"day_2020_01_{d:02d} long" for d in days))
    a = wide([1, 3], (None, "A", 0.0, 0.0, 5, 4), (None, "A", 0.0, 0.0, None, 2))
    b = wide([2, 3], ("", "A", 0.0, 0.0, 7, 8), ("x", "B", 0.0, 0.0, 1, None))
    day = lambda d: dt.date(2020, 1, d)
    got = {tuple(r) for r in aligned_counts({"a": a, "b": b}).collect()}
    assert got == {("A", "", day(1), 5, 0), ("A", "", day(2), 0, 7), ("A", "", day(3), 6, 8), ("B", "x", day(2), 0, 1), ("B", "x", day(3), 0, 0)}
    assert [tuple(r) for r in cumulative_decreases({"b": b}, ()).collect()] == [("b", "B", "x", day(3), 1, 0, 1)]


def test_wide_rows_move_once_and_long_lists_of_them_are_summed_first(spark, monkeypatch):
    rows = [("p", "A", 0.0, 0.0, 1, k) for k in range(5)] + [("p", "B", 0.0, 0.0, None, 7), ("p", "B", 0.0, 0.0, 2, 1)]
    df = spark.createDataFrame(rows, "province_state string, country_region string, lat double, long double, day_2020_01_01 long, day_2020_01_03 long")
    got = aligned_counts({"a": df, "b": df.where("country_region = 'B'")})
    top = above_the_last_join(got)
    assert "Window" in top and "Aggregate" not in top
    want = {("A", "p", 1, 5, 0), ("A", "p", 3, 10, 0), ("B", "p", 1, 2, 2), ("B", "p", 3, 8, 8)}
    found = lambda df: {(r.country_region, r.province_state, r.date.day, r.a, r.b) for r in df.collect()}
    assert found(got) == want
    monkeypatch.setattr(reshape, "MANY_ROWS", 4)
    assert found(aligned_counts({"a": df, "b": df.where("country_region = 'B'")})) == want


def test_case_counts_get_their_code_before_they_become_long_rows(spark, sf0001):
    plan = Q.compare_case_sources(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Generate posexplode")[0].count("Join") == 1  # the feed's, with sums per code and day
