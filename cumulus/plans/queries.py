"""Named jobs over an input folder.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that publish
or stream write below a fresh folder under ``spark.checkpoint.dir`` unless an
output folder is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import measures as M
from cumulus.operators import quality as Q
from cumulus.operators.facts import build_fact, fact_without_tests, latest_day, location_histories
from cumulus.operators.feed import (coded_locations, compare_cases, estimates_per_code, estimates_per_location,
                                    forward_filled_feed, reconcile, tests_per_code_day, unmatched_keys)
from cumulus.operators.gapfill import geometric_interior, relative_change
from cumulus.operators.reshape import (LOCATION_KEY, SERIES_NAMES, source_rows_per_location, spread,
                                       day_columns, unpivot_rows)
from cumulus.plans.build import DashboardBuild
from cumulus.plans.quarantine import location_faults, sound_build, with_reasons
from cumulus.plans.publish import export_tsv, manifest, publish, publish_extracts, read_published, write_history
from cumulus.session import fresh_work_dir
from cumulus.sources.tables import RefreshInputs

SERIES_TABLE_NAMES = {"confirmed": "series_confirmed", "recovered": "series_recovered",
                      "deaths": "series_deaths"}


def _build(spark: SparkSession, folder: str, **kwargs) -> DashboardBuild:
    return DashboardBuild(RefreshInputs.from_folder(spark, folder), **kwargs)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_history(df, path, mode="overwrite")
    return spark.read.parquet(path)


# -- reshaping -------------------------------------------------------------

def normalize_wide_series(spark: SparkSession, folder: str, series: str = "confirmed") -> DataFrame:
    """A wide series as long rows per country, province and day, with the four
    listed countries folded into national rows."""
    return _build(spark, folder).normalized(series)


def normalize_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed, recovered and deaths in one long table; fails if their keys differ."""
    return _build(spark, folder).aligned()


def unpivot_series_keep_provinces(spark: SparkSession, folder: str,
                                  series: str = "confirmed") -> DataFrame:
    """One row per wide row and day, nothing summed or folded."""
    b = _build(spark, folder)
    return unpivot_rows(b.inputs.series()[series], "number")


def country_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """National totals per country and day of the three normalized series."""
    b = _build(spark, folder)
    out = None
    for n, df in b.inputs.series().items():
        cells = unpivot_rows(spread(df), n).select("country_region", "date", *[
            F.col(m) if m == n else F.lit(None).cast("long").alias(m) for m in SERIES_NAMES])
        out = cells if out is None else out.unionByName(cells)
    return out.groupBy("country_region", "date").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in SERIES_NAMES])


def distinct_series_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized locations with the number of wide rows folded into each."""
    b = _build(spark, folder)
    return source_rows_per_location(b.inputs.confirmed, b.collapsed).select(
        *LOCATION_KEY, F.col("source_rows").cast("long"))


def approx_locations_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct provinces per country (a NULL province is one more value)."""
    b = _build(spark, folder)
    return b.inputs.confirmed.groupBy("country_region").agg(
        (F.theta_sketch_estimate(F.theta_sketch_agg("province_state", 14))
         + F.max(F.col("province_state").isNull().cast("int"))).cast("long").alias("locations"))


# -- dimension, estimates, fact -------------------------------------------

def build_location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows of observed locations with lu_id, map name and country group."""
    return _build(spark, folder).dimension


def estimate_daily_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Daily test estimates per location from the sparse national feed."""
    return _build(spark, folder).estimates_by_location()


def build_daily_fact(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The daily fact, written as a table and read back."""
    out = out_dir or fresh_work_dir(spark, "fact")
    return _written(spark, _build(spark, folder).fact, f"{out}/fact")


def latest_day_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows of the latest day, written as their own table."""
    out = out_dir or fresh_work_dir(spark, "snapshot")
    return _written(spark, _build(spark, folder).snapshot, f"{out}/snapshot")


def build_fact_without_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Outer-aligned fact without tests; unmatched locations get lu_id -1."""
    b = _build(spark, folder)
    return fact_without_tests(b.inputs.series(), b.dimension, collapsed=())


def location_timeline(spark: SparkSession, folder: str, country_region: str = "Kellandt",
                      province_state: str = "") -> DataFrame:
    """The full daily fact history of one location."""
    fact = _build(spark, folder).fact
    return fact.where((F.col("country_region") == country_region)
                      & (F.col("province_state") == province_state))


# -- refresh and publishing ------------------------------------------------

def refresh_dashboard_outputs(spark: SparkSession, folder: str, out_dir: str | None = None,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """Validate, publish dimension, fact and snapshot together, return the manifest."""
    out = out_dir or fresh_work_dir(spark, "published")
    return publish_refresh(spark, _build(spark, folder), out, run_ts or _now())


def publish_refresh(spark: SparkSession, b: DashboardBuild, out_dir: str, run_ts: dt.datetime, **more) -> DataFrame:
    """Validate a refresh and publish its tables together; ``more`` maps names to functions of the written tables."""
    b.validate()
    return publish(spark, {"dimension": b.dimension, "fact": b.fact,
                           "snapshot": lambda written: latest_day(written["fact"])} | more, out_dir, run_ts)


def refresh_with_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the sound locations and set faulty ones aside, with reasons; lists every location and its fact rows."""
    out, b = out_dir or fresh_work_dir(spark, "quarantine"), _build(spark, folder)
    faults = location_faults(b.inputs, b.collapsed).checkpoint()
    publish_refresh(spark, sound_build(b, faults), out, run_ts or _now(), set_aside=lambda written: with_reasons(faults))
    rows = read_published(spark, out, "fact").groupBy(*LOCATION_KEY).agg(F.count("*").alias("fact_rows"))
    return faults.join(rows, LOCATION_KEY, "left").fillna(0, ["fact_rows"])


def publish_dashboard_measures(spark: SparkSession, folder: str, out_dir: str | None = None,
                               run_ts: dt.datetime | None = None) -> DataFrame:
    """Refresh, and publish every measure at all levels and days, taken from the published tables."""
    out = out_dir or fresh_work_dir(spark, "measures")
    publish_refresh(spark, _build(spark, folder), out, run_ts or _now(),
                    measures=lambda written: M.measures_at_all_levels(written["fact"], written["dimension"]))
    return read_published(spark, out, "measures")


def refresh_manifest(spark: SparkSession, folder: str,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows per output of a refresh and the time of the run."""
    b = _build(spark, folder)
    return manifest({"dimension": b.dimension, "fact": b.fact, "snapshot": b.snapshot},
                    run_ts or _now())


def publish_tsv_extracts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dimension, fact and snapshot as tab-separated folders; rows written per folder."""
    out = out_dir or fresh_work_dir(spark, "extracts")
    return export_tsv(spark, _extracts(spark, folder), out)


def _extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    b = _build(spark, folder)
    fact = _written(spark, b.fact, fresh_work_dir(spark, "extracts-fact"))
    return {"dimension": b.dimension, "fact": fact, "snapshot": latest_day(fact)}


def tsv_extract_manifest(spark: SparkSession, folder: str, out_dir: str | None = None,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the text extracts and list each one's folder, rows and time of the run."""
    return publish_extracts(spark, _extracts(spark, folder), out_dir or fresh_work_dir(spark, "extracts"), run_ts or _now())


# -- measures --------------------------------------------------------------

def _fact_with(b: DashboardBuild, table: DataFrame, *columns: str) -> DataFrame:
    return b.with_dimension(table, *columns) if columns else table


def latest_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly growth of active, confirmed, deaths and recovered per country on the latest day."""
    b = _build(spark, folder)
    return M.growth(b.snapshot, ["country_region"])


def latest_growth_world(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly growth of the four counts over all locations on the latest day."""
    b = _build(spark, folder)
    return M.growth(b.snapshot, [])


def latest_growth_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per country group of the dimension ('' for non-members)."""
    b = _build(spark, folder)
    groups = b.dimension.select("lu_id", "country_group")
    rows = groups.join(b.snapshot, "lu_id", "left")
    return M.growth(rows, ["country_group"])


def latest_growth_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day growth for every single location, the finest dashboard slice."""
    b = _build(spark, folder)
    return M.growth(b.snapshot, ["lu_id", "country_region", "province_state"])


def growth_history_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly growth per country for every day of the history."""
    b = _build(spark, folder)
    return M.growth(b.fact, ["country_region", "date"])


def growth_history_world(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide daily and weekly growth for every day of the history."""
    b = _build(spark, folder)
    return M.growth(b.fact, ["date"])


def growth_history_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly growth per country group ('' for non-members) for every day."""
    b = _build(spark, folder)
    return M.growth(b.fact_with("country_group"), ["country_group", "date"])


def latest_positivity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-test rates (overall, last day, last week) per country on the latest day."""
    b = _build(spark, folder)
    return M.positive_rates(b.snapshot, ["country_region"])


def latest_positivity_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day positive-test rates per country group of the dimension, '' included."""
    b = _build(spark, folder)
    groups = b.dimension.select("lu_id", "country_group")
    return M.positive_rates(groups.join(b.snapshot, "lu_id", "left"), ["country_group"])


def positivity_history_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-test rates per country for every day of the history."""
    b = _build(spark, folder)
    return M.positive_rates(b.fact, ["country_region", "date"])


def positivity_history_world(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide positive-test rates for every day of the history."""
    b = _build(spark, folder)
    return M.positive_rates(b.fact, ["date"])


def positivity_history_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-test rates per country group for every day of the history."""
    b = _build(spark, folder)
    return M.positive_rates(b.fact_with("country_group"), ["country_group", "date"])


def dashboard_measures_for_selection(spark: SparkSession, folder: str,
                                     country_group: str | None = "Europe",
                                     countries: Sequence[str] = ()) -> DataFrame:
    """Every growth and positivity measure per day for one selection."""
    b = _build(spark, folder)
    b.validate()
    selected = F.lit(False)
    if country_group is not None:
        selected = selected | (F.col("country_group") == country_group)
    if countries:
        selected = selected | F.col("country_region").isin(list(countries))
    # Lags stay within a location, so only the selected ones need a fact.
    fact = build_fact(b.inputs.series(), b.dimension.where(selected), b.estimates_by_code, b.collapsed)
    return M.all_measures(fact, ["date"])


def country_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day totals per country with its map name."""
    b = _build(spark, folder)
    rows = b.with_dimension(b.snapshot, "country_region_map")
    return rows.groupBy("country_region").agg(
        F.first("country_region_map").alias("country_region_map"),
        F.count(F.lit(1)).cast("long").alias("locations"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("confirmed", "recovered", "deaths", "probably_recovered", "active", "tested")])


def country_latest_totals_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day totals per country group, '' for countries outside every group."""
    b = _build(spark, folder)
    return b.with_dimension(b.snapshot, "country_group").groupBy("country_group").agg(
        F.count_distinct("country_region").alias("countries"), F.count("*").alias("locations"),
        *[F.sum(c).alias(c) for c in
          ("confirmed", "recovered", "deaths", "probably_recovered", "active", "tested")])


def weekly_incidence_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New cases of the last seven rows per 100,000 residents, per country and day."""
    b = _build(spark, folder)
    return M.weekly_incidence(b.fact, b.dimension, ["country_region", "date"])


def compare_case_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths of the series against those the testing feed carries, per code and day."""
    b = _build(spark, folder)
    return compare_cases(b.aligned("iso3"), b.inputs.test_reports)


def daily_new_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New counts per country and day against each location's previous row."""
    return M.new_counts(_build(spark, folder).fact, ["country_region", "date"], 1)


def weekly_new_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """New counts per country and day against each location's row seven rows earlier."""
    return M.new_counts(_build(spark, folder).fact, ["country_region", "date"], 7)


def group_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and count totals per country group and day."""
    b = _build(spark, folder)
    rows = b.fact_with("country_group")
    return rows.groupBy("country_group", "date").agg(
        F.count(F.lit(1)).cast("long").alias("locations"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("confirmed", "recovered", "deaths", "active", "tested")])


def extrapolation_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each country's fact rows whose test figure is estimated, not reported."""
    fact = _build(spark, folder).fact
    return fact.groupBy("country_region").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("tested_is_extrapolated") == 1).cast("long").alias("estimated_rows")) \
        .withColumn("estimated_share", F.col("estimated_rows") / F.col("rows"))


# -- tests feed ------------------------------------------------------------

def reconcile_feed_with_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows matched to coded locations by country code, unmatched sides marked 'missing'."""
    b = _build(spark, folder)
    return reconcile(b.inputs.test_reports, b.dimension)


def unmatched_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed codes and located countries that fail to meet in the reconciliation, with row counts."""
    b = _build(spark, folder)
    return unmatched_keys(reconcile(b.inputs.test_reports, b.dimension))


def test_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed days and usable test reports per location, and the estimation method they select."""
    b = _build(spark, folder)
    per_code = b.estimates_by_code.groupBy(F.col("iso_code").alias("iso3")).agg(
        F.count(F.lit(1)).cast("long").alias("feed_days"),
        F.count_if(F.col("tested_reported") > 0).cast("long").alias("observations"))
    return coded_locations(b.dimension).join(per_code, "iso3").select(
        "lu_id", "feed_days", "observations",
        F.when(F.col("observations") >= 2, "line").otherwise("carry").alias("method"))


def forward_fill_feed_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Per code and day: reported tests and the last positive report carried forward."""
    b = _build(spark, folder)
    return forward_filled_feed(b.inputs.test_reports)


def _geometric(b: DashboardBuild) -> DataFrame:
    """Geometric interior estimate per code, attached to its locations."""
    geo = _geometric_per_code(b)
    locs = coded_locations(b.dimension)
    return geo.join(locs, geo["iso_code"] == locs["iso3"], "inner") \
        .select("lu_id", "date", "tested_geometric")


def _geometric_per_code(b: DashboardBuild) -> DataFrame:
    per_code = b.estimates_by_code.select("iso_code", "date", "tested_reported")
    return geometric_interior(per_code, ["iso_code"], "date", "tested_reported",
                              out="tested_geometric")


def geometric_test_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Interior gaps of each location's reported tests filled assuming steady relative growth."""
    return _geometric(_build(spark, folder))


def test_growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Relative day-to-day change of each location's geometrically filled test count."""
    b = _build(spark, folder)
    geo = _geometric_per_code(b)
    change = geo.select("iso_code", "date", relative_change(
        F.col("tested_geometric"), ["iso_code"], "date").alias("tested_change"))
    locs = coded_locations(b.dimension)
    return change.join(locs, change["iso_code"] == locs["iso3"], "inner") \
        .select("lu_id", "date", "tested_change")


def feed_coverage_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed code: span of days, rows, days reporting tests and zero reports."""
    return Q.feed_coverage(_build(spark, folder).inputs.test_reports)


def repeated_feed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Code-days reported more than once, whether the copies differ, and the sum the estimate uses."""
    return Q.repeated_feed_reports(_build(spark, folder).inputs.test_reports)


# -- checks ----------------------------------------------------------------

def check_series_alignment(spark: SparkSession, folder: str,
                           collapsed: Sequence[str] | None = None) -> DataFrame:
    """Keys the three normalized series do not all share; empty when aligned."""
    return _build(spark, folder).alignment_findings(collapsed)


def check_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Observed locations with no lookup row or several; empty when every location maps once."""
    b = _build(spark, folder)
    return Q.lookup_coverage(b.observed, b.inputs.lookup)


def check_missing_iso3(spark: SparkSession, folder: str, expected: int = 2) -> DataFrame:
    """Dimension rows without a country code against the expected number."""
    return Q.null_iso3(_build(spark, folder).dimension_unchecked, expected)


def locations_without_iso3(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension locations without a country code, which never get test figures."""
    dim = _build(spark, folder).dimension
    return dim.where(F.col("iso3").isNull()).select("lu_id", "country_region", "province_state", "UID")


def join_cardinality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys breaking the one-to-one or many-to-one shape of the fact's joins."""
    b = _build(spark, folder)
    series_keys = None
    for n in SERIES_NAMES:
        d = Q.duplicates(b.normalized(n), LOCATION_KEY + ["date"], "series_keys")
        series_keys = d if series_keys is None else series_keys.unionByName(d)
    series_keys = series_keys.groupBy("join_name", "key_value").agg(
        F.sum("rows").cast("long").alias("rows"))
    # The checks read the dimension and estimates as built, before the gating
    # checks, since duplicated keys are exactly what they look for.
    dim = b.dimension_unchecked
    codes = dim.where(F.col("iso3").isNotNull()).select("iso3").distinct()
    estimates = estimates_per_location(estimates_per_code(b.inputs.test_reports, codes), dim)
    parts = [
        series_keys,
        Q.duplicates(dim, LOCATION_KEY, "dimension_location"),
        Q.duplicates(estimates, ["lu_id", "date"], "estimate_day"),
        Q.duplicates(dim.where(F.col("iso3").isNotNull()), ["iso3"], "feed_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("join_name", "key_value", F.col("rows").cast("long"))


def key_fanout_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of locations sharing one country code or one country name."""
    return Q.key_fanout(_build(spark, folder).dimension)


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct locations, days and country codes, the sizes checked after each refresh."""
    b = _build(spark, folder)
    return Q.group_counts(b.inputs.confirmed, b.dimension, b.collapsed)


def repeated_series_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Locations listed on several rows of a wide series, and whether the copies are identical."""
    b = _build(spark, folder)
    return Q.repeated_series_rows({SERIES_TABLE_NAMES[n]: df for n, df in b.inputs.series().items()})


def unreported_series_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Empty day cells per table and location, and whether the last day is empty."""
    b = _build(spark, folder)
    return Q.unreported_cells({SERIES_TABLE_NAMES[n]: df for n, df in b.inputs.series().items()})


def cumulative_decreases(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days where a cumulative count falls below the previous day."""
    b = _build(spark, folder)
    return Q.cumulative_decreases({n: b.inputs.series()[n] for n in SERIES_NAMES}, b.collapsed)


def stale_series_locations(spark: SparkSession, folder: str, min_days: int = 14) -> DataFrame:
    """Locations whose confirmed count has not changed for ``min_days`` or more."""
    return Q.stale_locations(_build(spark, folder).normalized("confirmed"), min_days)


def lookup_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Location keys on several lookup rows, and whether a series observes them."""
    b = _build(spark, folder)
    return Q.lookup_duplicate_keys(b.inputs.lookup, b.observed)


def unused_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display-name overrides whose country matches no lookup row."""
    b = _build(spark, folder)
    return Q.unused_display_names(b.inputs.display_names, b.inputs.lookup)


def unmatched_country_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group memberships whose country code matches no lookup row."""
    b = _build(spark, folder)
    return Q.unmatched_country_groups(b.inputs.country_groups, b.inputs.lookup)


def locations_stopped_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Fact locations whose last day is before the latest day, with the days missed."""
    fact = _build(spark, folder).fact
    per_loc = fact.groupBy("lu_id", "country_region", "province_state").agg(
        F.max("date").alias("last_date"))
    max_date = fact.agg(F.max("date")).scalar()
    return (per_loc.where(F.col("last_date") < max_date)
            .select("lu_id", "country_region", "province_state", "last_date",
                    F.datediff(max_date, F.col("last_date")).cast("int").alias("days_behind")))



# -- streaming -------------------------------------------------------------

def stream_feed_latest_tests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed; keep each code's latest reported cumulative test count."""
    from cumulus.streaming.feed import latest_tests_stream
    out = out_dir or fresh_work_dir(spark, "latest-tests")
    return latest_tests_stream(spark, f"{folder.rstrip('/')}/test_reports*.parquet", out)


def stream_feed_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into a table keyed by code and day."""
    from cumulus.streaming.feed import upsert_stream
    out = out_dir or fresh_work_dir(spark, "feed-upsert")
    return upsert_stream(spark, f"{folder.rstrip('/')}/test_reports*.parquet", out)
