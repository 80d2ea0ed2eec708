"""The national testing feed: aggregation, test estimates, reconciliation.

The feed reports cumulative tests per country code and day, sparsely.  All
locations that share a country code receive the same national figures, so
the estimate is computed once per code and day and only then attached to
locations.  This keeps the estimate's work proportional to the feed (codes x
days), not to the number of locations, and keeps a country with thousands of
provinces from becoming one hot window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.gapfill import forward_fill, linear_estimate

ESTIMATE_COLUMNS = ["tested_reported", "tested_announced", "tested_extrapolated",
                    "tested", "tested_is_extrapolated"]


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a country code, the day parsed from ``yyyy-MM-dd``."""
    return (feed.where(F.col("iso_code").isNotNull())
            .withColumn("date", F.to_date(F.col("date"), "yyyy-MM-dd")))


def tests_per_code_day(feed: DataFrame) -> DataFrame:
    """One row per (iso_code, date): the sum of total_tests, NULL as 0.

    Repeated reports add up.  A day that is not ``yyyy-MM-dd`` fails the job
    under ANSI mode (Spark's default) rather than losing the row silently.
    """
    return (parsed_feed(feed).where(F.col("date").isNotNull())
            .groupBy("iso_code", "date")
            .agg(F.sum(F.coalesce(F.col("total_tests"), F.lit(0.0))).alias("reported")))


def estimate_tests(per_day: DataFrame, keys: list[str], order: str = "date",
                   reported: str = "reported") -> DataFrame:
    """Daily test estimate per entity from its reported cumulative totals.

    ``per_day`` has one row per entity and day with the reported total (0
    meaning not reported).  Adds, as longs rounded half to even:
    tested_reported; tested_announced, the last reported value at or before
    the day, else 0; tested, the linear estimate (see
    :func:`cumulus.operators.gapfill.linear_estimate`) floored at 0, or the
    announced value when fewer than two reports exist; tested_extrapolated =
    tested - tested_announced; and tested_is_extrapolated, 1 on every
    unreported row.
    """
    y = F.when(F.col(reported) != 0, F.col(reported).cast("double"))
    df = per_day.withColumn("__y", y)
    df = df.withColumn("__announced", F.coalesce(forward_fill(F.col("__y"), keys, order), F.lit(0.0)))
    df = linear_estimate(df, keys, order, "__y", out="__estimate", floor=0.0)
    announced = F.bround(F.col("__announced"), 0).cast("long")
    tested = F.bround(F.coalesce(F.col("__estimate"), F.lit(0.0)), 0).cast("long")
    return df.select(
        *[c for c in per_day.columns if c != reported],
        F.bround(F.col(reported), 0).cast("long").alias("tested_reported"),
        announced.alias("tested_announced"),
        (tested - announced).alias("tested_extrapolated"),
        tested.alias("tested"),
        F.col("__y").isNull().cast("int").alias("tested_is_extrapolated"),
    )


def estimates_per_code(feed: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Test estimates per (iso_code, date).

    ``codes`` (one column ``iso3``) restricts the work to codes some location
    carries; the restriction is a semi join, so it never multiplies rows.
    """
    per_day = tests_per_code_day(feed)
    if codes is not None:
        per_day = per_day.join(codes.select(F.col("iso3").alias("iso_code")), "iso_code", "left_semi")
    return estimate_tests(per_day, ["iso_code"], "date")


def coded_locations(dimension: DataFrame) -> DataFrame:
    """(lu_id, iso3) of dimension rows with a country code."""
    return dimension.where(F.col("iso3").isNotNull()).select("lu_id", "iso3")


def estimates_per_location(per_code: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach per-code estimates to every location with that code."""
    locs = coded_locations(dimension)
    return (per_code.join(locs, per_code["iso_code"] == locs["iso3"], "inner")
            .select("lu_id", "date", *ESTIMATE_COLUMNS))


def reconcile(feed: DataFrame, dimension: DataFrame, marker: str = "missing") -> DataFrame:
    """Full outer match of feed rows and coded dimension rows on the code.

    Each feed row pairs with every dimension row of its code; unmatched rows
    of either side appear once.  NULL iso_code, iso3, location and
    country_region become ``marker``.  The date stays the feed's text.

    The match is written as an inner join plus the unmatched rows of each
    side (two anti joins) rather than one full outer join: a country code
    shared by a large share of all locations makes the join skewed, and
    adaptive execution splits skewed partitions of inner joins only.
    """
    f = feed.select("iso_code", "location", "date", "total_tests")
    d = dimension.where(F.col("iso3").isNotNull()).select(
        "iso3", "country_region", "province_state", "lu_id")
    cols = ["iso_code", "iso3", "location", "country_region", "province_state", "lu_id",
            "date", "total_tests"]
    matched = f.join(d, f["iso_code"] == d["iso3"], "inner").select(*cols)
    feed_only = f.join(d, f["iso_code"] == d["iso3"], "left_anti").select(
        "iso_code", F.lit(None).cast("string").alias("iso3"), "location",
        F.lit(None).cast("string").alias("country_region"),
        F.lit(None).cast("string").alias("province_state"),
        F.lit(None).cast("long").alias("lu_id"), "date", "total_tests")
    dim_only = d.join(f, d["iso3"] == f["iso_code"], "left_anti").select(
        F.lit(None).cast("string").alias("iso_code"), "iso3",
        F.lit(None).cast("string").alias("location"), "country_region", "province_state",
        "lu_id", F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("double").alias("total_tests"))
    joined = matched.unionByName(feed_only).unionByName(dim_only)
    return joined.select(
        F.coalesce(F.col("iso_code"), F.lit(marker)).alias("iso_code"),
        F.coalesce(F.col("iso3"), F.lit(marker)).alias("iso3"),
        F.coalesce(F.col("location"), F.lit(marker)).alias("location"),
        F.coalesce(F.col("country_region"), F.lit(marker)).alias("country_region"),
        "province_state", "lu_id", "date", "total_tests")


def unmatched_keys(reconciled: DataFrame, marker: str = "missing") -> DataFrame:
    """Distinct (iso_code, iso3, location, country_region) with a marker, and their rows."""
    keys = ["iso_code", "iso3", "location", "country_region"]
    any_marker = F.lit(False)
    for k in keys:
        any_marker = any_marker | (F.col(k) == F.lit(marker))
    return reconciled.where(any_marker).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def compare_cases(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Cases and deaths of the series next to those of the feed, per code and day.

    ``counts`` has iso3, date, confirmed and deaths per location.  Repeated feed
    rows count once, by their greatest figure; a difference is NULL where the
    feed has no figure.  Only codes and days found in both have a row.
    """
    ours = counts.where(F.col("iso3").isNotNull()).groupBy("iso3", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
    theirs = parsed_feed(feed).groupBy(F.col("iso_code").alias("iso3"), "date").agg(
        F.max("total_cases").alias("feed_confirmed"), F.max("total_deaths").alias("feed_deaths"))
    return ours.join(theirs, ["iso3", "date"]).select(
        "iso3", "date", "confirmed", "feed_confirmed",
        (F.col("confirmed") - F.col("feed_confirmed")).alias("confirmed_difference"),
        "deaths", "feed_deaths", (F.col("deaths") - F.col("feed_deaths")).alias("deaths_difference"))


def forward_filled_feed(feed: DataFrame) -> DataFrame:
    """Per (iso_code, date): reported total and the last total above 0 so far."""
    per_day = tests_per_code_day(feed)
    positive = F.when(F.col("reported") > 0, F.col("reported"))
    return per_day.select(
        "iso_code", "date", "reported",
        forward_fill(positive, ["iso_code"], "date").alias("tests_last_known"))
