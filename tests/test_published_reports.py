"""Jobs over published tables and comparisons of sources, with expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.operators import measures as M
from cumulus.operators.facts import FACT_COLUMNS, fact_without_tests
from cumulus.operators.feed import compare_cases
from cumulus.plans import queries as Q
from cumulus.plans.incremental import fact_changes

DAYS = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]


def _wide(spark, rows):
    return spark.createDataFrame([(p, c, 0.0, 0.0, *n) for p, c, *n in rows],
                                 "province_state string, country_region string, lat double, long double, "
                                 "day_2021_01_01 long, day_2021_01_02 long")


def test_recoveries_without_confirmed_cases_have_no_location_id(spark):
    series = {"confirmed": _wide(spark, [("", "A", 5, 9)]), "deaths": _wide(spark, [("", "A", 1, 1)]),
              "recovered": _wide(spark, [("", "A", 0, 2), ("", "B", 0, 3)])}
    dim = spark.createDataFrame([("A", "", 7), ("B", "", 8), ("C", "", 9)], "country_region string, province_state string, lu_id long")
    got = fact_without_tests(series, dim).select("lu_id", "country_region", "date", "active", "recovered", "lag_1_active")
    # B's only row above zero is that of its recoveries; C is in no series.
    assert sorted(map(tuple, got.collect())) == [(-1, "B", DAYS[1], -3, 3, 0), (7, "A", DAYS[0], 4, 0, 0), (7, "A", DAYS[1], 6, 2, 4)]


def test_sources_of_cases_are_compared_by_code_and_day(spark):
    counts = spark.createDataFrame([("AAA", DAYS[0], 3, 1), ("AAA", DAYS[0], 4, 0), ("BBB", DAYS[0], 1, 1), (None, DAYS[0], 9, 9)],
                                   "iso3 string, date date, confirmed long, deaths long")
    feed = spark.createDataFrame([("AAA", "2021-01-01", 5.0, None), ("AAA", "2021-01-01", 5.0, None), ("CCC", "2021-01-01", 1.0, 1.0)],
                                 "iso_code string, date string, total_cases double, total_deaths double")
    assert [tuple(r) for r in compare_cases(counts, feed).collect()] == [("AAA", DAYS[0], 7, 5.0, 2.0, 1, None, None)]


def test_incidence_counts_only_locations_with_residents(spark):
    fact = spark.createDataFrame([(1, "A", 30, 10), (2, "A", 99, 0), (3, "B", 5, 0)],
                                 "lu_id long, country_region string, confirmed long, lag_7_confirmed long")
    dim = spark.createDataFrame([(1, 1000), (2, 0), (3, None)], "lu_id long, Population long")
    got = {r[0]: tuple(r)[1:] for r in M.weekly_incidence(fact, dim, ["country_region"]).collect()}
    assert got == {"A": (1000, 20, 2000.0), "B": (None, None, None)}


def test_changes_between_two_facts(spark):
    def fact(rows):
        df = spark.createDataFrame(rows, "lu_id long, date date, confirmed long")
        return df.select(*[F.col(c) if c in df.columns else F.lit("x" if c.endswith(("region", "state")) else None).alias(c)
                           for c in FACT_COLUMNS])
    old = fact([(1, DAYS[0], 5), (2, DAYS[0], 5), (3, DAYS[0], 5)])
    new = fact([(1, DAYS[0], 6), (1, DAYS[1], 7), (2, DAYS[0], 5)])
    got = fact_changes(old, new).drop("country_region", "province_state")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 1, DAYS[0], DAYS[1]), (3, 0, 1, 0, DAYS[0], DAYS[0])]


def test_published_measures_equal_those_of_the_snapshot(spark, sf0001):
    got = Q.publish_dashboard_measures(spark, sf0001)
    last = got.agg(F.max("date")).first()[0]
    for level, slice_cols, job in (("country", ["country_region"], Q.latest_growth_by_country), ("world", [], Q.latest_growth_world)):
        expected = job(spark, sf0001)
        rows = got.where((F.col("level") == level) & (F.col("date") == last))
        rows = rows.select(*[F.col("member").alias(c) for c in slice_cols], *[c for c in expected.columns if c not in slice_cols])
        assert rows.count() > 0 and rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_group_totals_add_up_to_the_snapshot(spark, sf0001):
    groups, snapshot = Q.country_latest_totals_by_group(spark, sf0001), Q.latest_day_snapshot(spark, sf0001)
    sums = [F.sum(c) for c in ("confirmed", "active", "tested")]
    assert tuple(groups.agg(*sums, F.sum("locations")).first()) == tuple(snapshot.agg(*sums, F.count("*")).first())


def test_listed_extracts_can_be_read(spark, sf0001, scratch):
    from cumulus.plans.publish import read_tsv
    rows = Q.tsv_extract_manifest(spark, sf0001, scratch, dt.datetime(2021, 3, 4, 5, 6, 7)).collect()
    assert {r.table_name for r in rows} == {"dimension", "fact", "snapshot"}
    snapshot = next(r for r in rows if r.table_name == "snapshot")
    assert snapshot.refreshed_at == "04/03/2021 05:06:07"
    schema = Q.latest_day_snapshot(spark, sf0001).schema
    assert read_tsv(spark, snapshot.folder, schema).count() == snapshot.row_count
