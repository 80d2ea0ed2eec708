"""Data-quality checks.  Each returns a DataFrame of findings.

The refresh refuses to publish when the gating checks find anything:
series keys that do not align, observed locations with no or several lookup
rows, and a number of dimension rows without a country code other than
expected.  The remaining checks only report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.dimension import keyed_lookup
from cumulus.operators.reshape import (LOCATION_KEY, all_days, cells_by_day, day_columns, location_cells,
                                       observed_locations)


class ValidationError(RuntimeError):
    """A gating check failed; nothing was published."""

    def __init__(self, check: str, detail: str = ""):
        super().__init__(f"validation failed: {check}" + (f" ({detail})" if detail else ""))
        self.check = check


def _null_safe(left: DataFrame, right: DataFrame, keys: Iterable[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def lookup_coverage(observed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Observed location keys whose number of lookup rows is not exactly 1."""
    per_key = keyed_lookup(lookup).groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("lookup_rows"))
    return (observed.join(per_key, LOCATION_KEY, "left")
            .select(*LOCATION_KEY, F.coalesce(F.col("lookup_rows"), F.lit(0)).cast("long")
                    .alias("lookup_rows"))
            .where(F.col("lookup_rows") != 1))


def null_iso3(dimension: DataFrame, expected: int = 2) -> DataFrame:
    """One row: dimension rows without iso3, the expected number, and whether they agree."""
    n = F.count_if(F.col("iso3").isNull()).cast("long")
    return dimension.agg(n.alias("null_iso3")).select(
        "null_iso3", F.lit(expected).cast("int").alias("expected"),
        (F.col("null_iso3") == F.lit(expected)).alias("passed"))


def duplicates(df: DataFrame, keys: list[str], join_name: str) -> DataFrame:
    """Key values occurring more than once, as 'a|b|c' strings with their counts."""
    parts = [F.date_format(F.col(k), "yyyy-MM-dd") if dict(df.dtypes)[k] == "date"
             else F.col(k).cast("string") for k in keys]
    key_value = F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(join_name).alias("join_name"), key_value.alias("key_value"), "rows"))


def key_fanout(dimension: DataFrame) -> DataFrame:
    """Largest number of distinct locations sharing one iso3 or one country."""
    triples = dimension.select("iso3", "country_region", "province_state").distinct()
    by_code = (triples.where(F.col("iso3").isNotNull()).groupBy("iso3").count()
               .agg(F.max("count").alias("max_locations"))
               .select(F.lit("iso3").alias("attribute"), "max_locations"))
    by_country = (triples.groupBy("country_region").count()
                  .agg(F.max("count").alias("max_locations"))
                  .select(F.lit("country_region").alias("attribute"), "max_locations"))
    return by_code.unionByName(by_country).select(
        "attribute", F.coalesce(F.col("max_locations"), F.lit(0)).cast("long").alias("max_locations"))


def group_counts(confirmed: DataFrame, dimension: DataFrame, collapsed: Iterable[str]) -> DataFrame:
    """Distinct locations and days of a normalized series and distinct iso3 codes."""
    locs = observed_locations(confirmed, collapsed).agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("locations").alias("measure"), "value")
    n_days = len({d for _, d in day_columns(confirmed)})
    has_rows = confirmed.limit(1).count() > 0
    days = confirmed.sparkSession.range(1).select(
        F.lit("days").alias("measure"), F.lit(n_days if has_rows else 0).cast("long").alias("value"))
    codes = dimension.agg(F.count_distinct("iso3").alias("value")) \
        .select(F.lit("iso3_codes").alias("measure"), "value")
    return locs.unionByName(days).unionByName(codes).select(
        "measure", F.col("value").cast("long").alias("value"))


def repeated_series_rows(series: Mapping[str, DataFrame]) -> DataFrame:
    """Location pairs on several rows of a wide table, and whether the copies agree.

    Only rows of repeated pairs take part in the comparison of whole rows, so
    the full-row distinct runs on the few repeated rows, not the table.
    """
    out = None
    keys = ["country_region", "province_state"]
    for table_name, df in series.items():
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        rows = df.join(counts, _null_safe(df, counts, keys), "left_semi")
        variants = rows.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("variants"))
        found = counts.join(variants, _null_safe(counts, variants, keys), "inner").select(
            F.lit(table_name).alias("table_name"), counts["country_region"],
            counts["province_state"], "copies", (F.col("variants") == 1).alias("identical"))
        out = found if out is None else out.unionByName(found)
    return out


def unreported_cells(series: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and location pair: empty day cells, and whether the last day is empty."""
    out = None
    keys = ["country_region", "province_state"]
    for table_name, df in series.items():
        days = day_columns(df)
        if not days:
            continue
        last_col = max(days, key=lambda cd: cd[1])[0]
        cells = F.expr("array(" + ", ".join(f"`{c}`" for c, _ in days) + ")")
        nulls = (F.lit(len(days)) - F.size(F.array_compact(cells))).cast("long")
        found = (df.select(*keys, nulls.alias("n"), F.col(last_col).isNull().alias("last_null"))
                 .groupBy(*keys)
                 .agg(F.sum("n").cast("long").alias("null_cells"),
                      F.bool_or("last_null").alias("last_day_null"))
                 .where(F.col("null_cells") > 0)
                 .select(F.lit(table_name).alias("table_name"), *keys, "null_cells", "last_day_null"))
        out = found if out is None else out.unionByName(found)
    return out


def cumulative_decreases(series: Mapping[str, DataFrame], collapsed: Iterable[str]) -> DataFrame:
    """Location-days of wide series whose summed count is below the count of the previous date."""
    out = None
    for name, df in series.items():
        days = all_days({name: df})
        cells = location_cells({name: df}, collapsed)
        rows = cells_by_day(cells, days, [name], previous=True)
        found = rows.where(F.col(name) < F.col("previous")).select(
            F.lit(name).alias("series"), *LOCATION_KEY, "date", "previous", F.col(name).alias("current"),
            (F.col("previous") - F.col(name)).alias("drop"))
        out = found if out is None else out.unionByName(found)
    return out


def stale_locations(confirmed_long: DataFrame, min_days: int = 14) -> DataFrame:
    """Locations whose confirmed count has not changed for ``min_days`` or more."""
    w = Window.partitionBy(*LOCATION_KEY).orderBy("date")
    marked = confirmed_long.select(
        *LOCATION_KEY, "date", "confirmed",
        (F.col("confirmed") != F.lag("confirmed", 1).over(w)).alias("changed"))
    per_loc = marked.groupBy(*LOCATION_KEY).agg(
        F.max(F.when(F.col("changed"), F.col("date"))).alias("last_change"),
        F.max_by("confirmed", "date").alias("confirmed_last"),
        F.max("date").alias("loc_last"))
    # Every normalized location has a row for every day of the series, so its
    # own last date is the last date of the series.
    stale = F.datediff(F.col("loc_last"), F.col("last_change"))
    return (per_loc.select(*LOCATION_KEY, "last_change", stale.cast("int").alias("stale_days"),
                           F.col("confirmed_last").cast("long").alias("confirmed_last"))
            .where(F.col("last_change").isNull() | (F.col("stale_days") >= min_days)))


def lookup_duplicate_keys(lookup: DataFrame, observed: DataFrame) -> DataFrame:
    """Lookup location keys on several rows, and whether a series observes them."""
    dups = (keyed_lookup(lookup).groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))
    flagged = observed.select(*LOCATION_KEY, F.lit(True).alias("in_series"))
    return dups.join(flagged, LOCATION_KEY, "left").select(
        *LOCATION_KEY, F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("in_series"), F.lit(False)).alias("in_series"))


def unused_display_names(display_names: DataFrame, lookup: DataFrame) -> DataFrame:
    countries = lookup.select(F.col("Country_Region").alias("country_region"))
    return display_names.join(countries, "country_region", "left_anti") \
        .select("country_region", "country_region_map")


def unmatched_country_groups(country_groups: DataFrame, lookup: DataFrame) -> DataFrame:
    codes = lookup.where(F.col("iso2").isNotNull()).select("iso2")
    return country_groups.join(codes, "iso2", "left_anti").select("iso2", "country_group")


def repeated_feed_reports(feed: DataFrame) -> DataFrame:
    """Code-days reported on several rows, whether the copies differ, and their sum."""
    return (feed.where(F.col("iso_code").isNotNull())
            .groupBy("iso_code", "date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("total_tests").alias("distinct_total_tests"),
                 F.sum(F.coalesce(F.col("total_tests"), F.lit(0.0))).alias("summed_total_tests"))
            .where(F.col("rows") > 1)
            .select("iso_code", "date", F.col("rows").cast("long"),
                    F.col("distinct_total_tests").cast("long"), "summed_total_tests"))


def feed_coverage(feed: DataFrame) -> DataFrame:
    """Per code: first and last day, rows, days reporting tests, zero reports."""
    rows = (feed.where(F.col("iso_code").isNotNull())
            .withColumn("day", F.to_date("date", "yyyy-MM-dd")))
    return rows.groupBy("iso_code").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.when(F.col("total_tests") > 0, F.col("day"))).cast("long").alias("report_days"),
        F.count_if(F.col("total_tests") == 0).cast("long").alias("zero_reports"))
