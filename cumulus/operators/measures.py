"""Dashboard measures as grouped aggregations over any slice.

A slice is a list of grouping columns: [] for the world, ["country_group"],
["country_region"], ["lu_id", ...] for single locations; add "date" for a
history.  Each measure is computed from sums over the slice, so partial
aggregation runs before the shuffle and a hot slice (the world, or the group
of non-members) costs one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.measures import (GROWTH_MEASURES, daily_growth, positivity,
                                        weekly_growth)

GROWTH_COLUMNS = [f"growth_day_{m}" for m in GROWTH_MEASURES] + \
    [f"growth_week_{m}" for m in GROWTH_MEASURES]
POSITIVITY_COLUMNS = ["positivity_total", "positivity_day", "positivity_week"]


GROWTH_INPUTS = [c for m in GROWTH_MEASURES for c in (m, f"lag_1_{m}", f"lag_7_{m}")]
POSITIVITY_INPUTS = ["confirmed", "tested", "lag_1_confirmed", "lag_1_tested",
                     "lag_7_confirmed", "lag_7_tested"]


def _sums(columns: Sequence[str]) -> list:
    return [F.sum(F.col(c)).alias(f"s_{c}") for c in columns]


def s(c: str) -> F.Column:
    """The slice sum of column c."""
    return F.col(f"s_{c}")


def _growth_exprs() -> list:
    return ([daily_growth(s(m), s(f"lag_1_{m}")).alias(f"growth_day_{m}") for m in GROWTH_MEASURES]
            + [weekly_growth(s(m), s(f"lag_7_{m}")).alias(f"growth_week_{m}")
               for m in GROWTH_MEASURES])


def _positivity_exprs() -> list:
    return [
        positivity(s("confirmed"), s("tested")).alias("positivity_total"),
        positivity(s("confirmed") - s("lag_1_confirmed"),
                   s("tested") - s("lag_1_tested")).alias("positivity_day"),
        positivity(s("confirmed") - s("lag_7_confirmed"),
                   s("tested") - s("lag_7_tested")).alias("positivity_week"),
    ]


def _aggregate(df: DataFrame, slice_cols: Sequence[str], sums: list, exprs: list) -> DataFrame:
    slice_cols = list(slice_cols)
    grouped = df.groupBy(*slice_cols).agg(*sums) if slice_cols else df.agg(*sums)
    return grouped.select(*slice_cols, *exprs)


def growth(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Daily and weekly growth of active, confirmed, deaths and recovered."""
    return _aggregate(df, slice_cols, _sums(GROWTH_INPUTS), _growth_exprs())


def positive_rates(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Positive-test rates: overall, over the last day and over the last week."""
    return _aggregate(df, slice_cols, _sums(POSITIVITY_INPUTS), _positivity_exprs())


def all_measures(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Growth and positivity in one aggregation."""
    inputs = list(dict.fromkeys(GROWTH_INPUTS + POSITIVITY_INPUTS))
    return _aggregate(df, slice_cols, _sums(inputs), _growth_exprs() + _positivity_exprs())


def measures_at_all_levels(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """All measures per day for the world, every group, every country and every location.

    ``member`` names the slice within its ``level``: '' for the world, the
    group, the country, or the location's lu_id in digits.  A location's sums are its
    fact row; all wider slices add up the sums of countries, which are far fewer rows.
    """
    inputs = list(dict.fromkeys(GROWTH_INPUTS + POSITIVITY_INPUTS))
    rows = fact.join(dimension.select("lu_id", "country_group"), "lu_id")
    countries = rows.groupBy("country_group", "country_region", "date").agg(*_sums(inputs))
    levels = {"world": F.lit(""), "group": F.col("country_group"), "country": F.col("country_region")}
    slices = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), member.alias("member")) for level, member in levels.items()]))
    wider = countries.select("*", slices.alias("slice")).groupBy("slice.level", "slice.member", "date").agg(
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in inputs])
    single = rows.select(F.lit("location").alias("level"), F.col("lu_id").cast("string").alias("member"), "date",
                         *[F.col(c).alias(f"s_{c}") for c in inputs])
    return wider.unionByName(single).select("level", "member", "date", *_growth_exprs(), *_positivity_exprs())


def weekly_incidence(fact: DataFrame, dimension: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """New cases over seven rows per 100,000 residents of each slice.

    Only locations with a population above 0 count, in both figures; a slice
    without any has NULL figures.
    """
    rows = fact.join(dimension.where(F.col("Population") > 0).select("lu_id", "Population"), "lu_id", "left")
    new = F.when(F.col("Population").isNotNull(), F.col("confirmed") - F.col("lag_7_confirmed"))
    return rows.groupBy(*slice_cols).agg(
        F.sum("Population").alias("population"), F.sum(new).alias("new_confirmed")).withColumn(
        "incidence", 100000 * F.col("new_confirmed") / F.col("population"))


def new_counts(fact: DataFrame, slice_cols: Sequence[str], period: int) -> DataFrame:
    """Sum of each count minus the sum of its lag ``period`` rows earlier."""
    counts = ("confirmed", "recovered", "deaths", "tested", "active")
    return fact.groupBy(*slice_cols).agg(
        *[(F.sum(c) - F.sum(f"lag_{period}_{c}")).cast("long").alias(f"new_{c}") for c in counts])
