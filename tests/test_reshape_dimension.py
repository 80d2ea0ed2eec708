"""Reshaping laws, key checks and the dimension's ids."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.operators.dimension import DIMENSION_COLUMNS, positional_ids, with_published_ids
from cumulus.operators.quality import ValidationError
from cumulus.operators.reshape import normalize_series, series_alignment, unpivot_rows
from cumulus.plans import queries as Q
from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs, conform_wide


def _wide(spark, rows, days=("day_2020_01_22", "day_2020_01_23")):
    cols = "province_state string, country_region string, lat double, long double, " + \
        ", ".join(f"{d} long" for d in days)
    return conform_wide(spark.createDataFrame(rows, cols))


def test_rejects_a_column_that_is_not_a_day(spark):
    df = spark.createDataFrame([("a", "B", 0.0, 0.0, 1)],
                               "province_state string, country_region string, lat double, long double, day_2020_02_30 long")
    with pytest.raises(ValueError):
        conform_wide(df)


def test_collapsed_country_folds_provinces_and_empty_cells_count_zero(spark):
    df = _wide(spark, [("p1", "Ostrand", 0.0, 0.0, 1, None), ("p2", "Ostrand", 0.0, 0.0, 2, None),
                       ("p1", "Other", 0.0, 0.0, 1, 3), ("p2", "Other", 0.0, 0.0, 2, 4)])
    out = {(r.country_region, r.province_state, r.date): r.confirmed
           for r in normalize_series(df, "confirmed", ["Ostrand"]).collect()}
    assert out[("Ostrand", "", dt.date(2020, 1, 22))] == 3
    assert out[("Ostrand", "", dt.date(2020, 1, 23))] == 0
    assert out[("Other", "p1", dt.date(2020, 1, 23))] == 3
    assert len(out) == 6


def test_normalization_conserves_totals_on_odd_rows(spark, odd):
    b = DashboardBuild(RefreshInputs.from_folder(spark, odd))
    for name, df in b.inputs.series().items():
        cells = unpivot_rows(df, "n")
        assert cells.count() == df.count() * (len(df.columns) - 4)
        total = cells.agg(F.sum("n")).first()[0]
        assert b.normalized(name).agg(F.sum(name)).first()[0] == total


def test_alignment_reports_missing_locations_and_days(spark):
    a = _wide(spark, [("", "A", 0.0, 0.0, 1, 1), ("", "B", 0.0, 0.0, 1, 1)])
    b = _wide(spark, [("", "A", 0.0, 0.0, 1, 1)])
    c = _wide(spark, [("", "A", 0.0, 0.0, 1), ("", "B", 0.0, 0.0, 1)], days=("day_2020_01_22",))
    out = series_alignment({"confirmed": a, "recovered": b, "deaths": c}).collect()
    got = {(r.country_region, r.date, r.in_confirmed, r.in_recovered, r.in_deaths) for r in out}
    assert got == {
        ("A", dt.date(2020, 1, 23), True, True, False),
        ("B", dt.date(2020, 1, 22), True, False, True),
        ("B", dt.date(2020, 1, 23), True, False, False),
    }


def test_ids_follow_several_columns_of_any_type(spark):
    """Ids equal those of one window, with ties in the first column and nulls."""
    df = spark.range(0, 3000, numPartitions=7).select(
        F.when(F.col("id") % 50 > 0, F.format_string("n%d", F.col("id") * 7919 % 13)).alias("name"), (F.col("id") * 31 % 3001).alias("UID"))
    expected = df.withColumn("lu_id", (F.row_number().over(Window.orderBy("name", "UID")) - 1).cast("long"))
    assert sorted(positional_ids(df, "name", "UID").collect(), key=str) == sorted(expected.collect(), key=str)
    assert positional_ids(df.where("false"), "UID").count() == 0


def test_published_ids_stay(spark):
    dim = spark.createDataFrame([(u, i) for i, u in enumerate([3, 5, 8, 9])], "UID long, lu_id long").select(
        *[F.col(c) if c in ("UID", "lu_id") else F.lit(None).cast("string").alias(c) for c in DIMENSION_COLUMNS])
    published = spark.createDataFrame([(5, 0), (9, 4), (10, 6)], "UID long, lu_id long")
    extended = with_published_ids(dim, published)
    assert {r.UID: r.lu_id for r in extended.collect()} == {5: 0, 9: 4, 3: 7, 8: 8}
    assert {r.UID: r.lu_id for r in with_published_ids(dim, extended).collect()} == {5: 0, 9: 4, 3: 7, 8: 8}


def test_dimension_ids_survive_repartitioning(spark, sf001):
    b = DashboardBuild(RefreshInputs.from_folder(spark, sf001))
    a = {r.UID: r.lu_id for r in b.dimension.collect()}
    inputs = b.inputs
    shuffled = RefreshInputs(inputs.confirmed.repartition(5), inputs.recovered, inputs.deaths,
                             inputs.lookup.repartition(7), inputs.country_groups,
                             inputs.display_names, inputs.test_reports)
    c = {r.UID: r.lu_id for r in DashboardBuild(shuffled).dimension.collect()}
    assert a == c


def test_refresh_refuses_misaligned_series(spark, sf001):
    inputs = RefreshInputs.from_folder(spark, sf001)
    broken = RefreshInputs(inputs.confirmed, inputs.recovered.where("country_region <> 'Dalmoria'"),
                           inputs.deaths, inputs.lookup, inputs.country_groups,
                           inputs.display_names, inputs.test_reports)
    with pytest.raises(ValidationError) as err:
        DashboardBuild(broken).fact
    assert err.value.check == "series_alignment"


def test_refresh_refuses_missing_lookup_rows(spark, sf001):
    inputs = RefreshInputs.from_folder(spark, sf001)
    broken = RefreshInputs(inputs.confirmed, inputs.recovered, inputs.deaths,
                           inputs.lookup.where("Country_Region <> 'Dalmoria'"),
                           inputs.country_groups, inputs.display_names, inputs.test_reports)
    with pytest.raises(ValidationError) as err:
        DashboardBuild(broken).dimension
    assert err.value.check == "lookup_coverage"


def test_approximate_locations_within_five_percent(spark, sf001):
    approx = {r.country_region: r.locations for r in Q.approx_locations_per_country(spark, sf001).collect()}
    df = RefreshInputs.from_folder(spark, sf001).confirmed
    exact = {r.country_region: r.n for r in df.groupBy("country_region").agg(
        (F.count_distinct("province_state") + F.max(F.col("province_state").isNull().cast("int"))).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_odd_inputs_run_through_the_checks(spark, odd):
    """Repeated rows and keys in the odd copy surface as findings, not crashes."""
    rep = Q.repeated_series_rows(spark, odd).collect()
    assert rep and all(r.copies > 1 for r in rep)
    assert Q.repeated_feed_reports(spark, odd).count() > 0
    assert os.path.isdir(odd)


def test_refresh_refuses_series_missing_a_day(spark, sf0001):
    inputs = RefreshInputs.from_folder(spark, sf0001)
    broken = RefreshInputs(inputs.confirmed, inputs.recovered.drop("day_2021_06_23"),
                           inputs.deaths, inputs.lookup, inputs.country_groups,
                           inputs.display_names, inputs.test_reports)
    with pytest.raises(ValidationError) as err:
        DashboardBuild(broken).validate()
    assert err.value.check == "series_alignment"
    findings = DashboardBuild(broken).alignment_findings().collect()
    assert findings and all(r.date == dt.date(2021, 6, 23) and not r.in_recovered for r in findings)
