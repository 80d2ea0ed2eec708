"""Plan shape: built-in operators only, no cartesian products."""

from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf0001):
    b = DashboardBuild(RefreshInputs.from_folder(spark, sf0001))
    plan = _plan(b.fact)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_lags_are_partitioned_by_location(spark, sf0001):
    """Only the bounded id assignment over the lookup may use one partition.

    Counts look back within their location's own array, at places found per country code.
    """
    b = DashboardBuild(RefreshInputs.from_folder(spark, sf0001))
    plan = _plan(b.fact)
    lag_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(at_0" in line]
    assert lag_windows and "lag(confirmed" not in plan
    for line in lag_windows:
        assert "windowspecdefinition(iso3" in line


def test_scan_prunes_feed_columns(spark, sf0001):
    b = DashboardBuild(RefreshInputs.from_folder(spark, sf0001))
    plan = _plan(b.estimates_by_code)
    scan = [line for line in plan.splitlines() if "test_reports" in line][0]
    assert "ReadSchema: struct<iso_code:string,date:string,total_tests:double>" in scan


def test_location_filter_reaches_the_series_scans(spark, sf0001):
    from cumulus.plans import queries as Q
    plan = _plan(Q.location_timeline(spark, sf0001, "Kellandt", ""))
    # Scans that read day columns carry the filter; the key-only scan behind
    # the dimension reads two columns of every row.
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "series_" in line and "day_2020_01_22" in line]
    assert len(scans) >= 3
    for line in scans:
        assert "PushedFilters: [IsNotNull(country_region), EqualTo(country_region,Kellandt)]" in line
