"""Composition of the refresh: dimension, test estimates, fact and snapshot.

:class:`DashboardBuild` holds the inputs and builds every derived table
lazily, running the gating checks once before the first table that depends
on them.  Each derived table is a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.dimension import build_dimension, with_published_ids
from cumulus.operators.facts import build_fact, days_behind, days_behind_latest
from cumulus.operators.feed import estimates_per_code, estimates_per_location, tests_per_code_day
from cumulus.operators.quality import (ValidationError, lookup_coverage, null_iso3)
from cumulus.operators.reshape import (LOCATION_KEY, SERIES_NAMES, aligned_counts, alignment_failure, day_columns,
                                       normalize_series, observed_locations, only_days, series_alignment)
from cumulus.sources.tables import RefreshInputs

# Countries whose provinces are summed into one national row before any
# join: they report by province in some tables but not in others (one of
# them reports recoveries only nationally), so their provinces only line up
# across the three series once folded.
COLLAPSED_COUNTRIES = ("Ostrand", "Marevia", "Belcastro", "Tullmark")

# Dimension rows expected without a country code: the two cruise ships.
EXPECTED_NULL_ISO3 = 2


class DashboardBuild:
    """Lazily built tables of one refresh over a set of inputs."""

    def __init__(self, inputs: RefreshInputs, collapsed: Sequence[str] = COLLAPSED_COUNTRIES,
                 expected_null_iso3: int | None = EXPECTED_NULL_ISO3,
                 published_dimension: DataFrame | None = None):
        """``published_dimension`` gives known locations the ids they have there.

        With ``expected_null_iso3`` None any number of locations may lack a code.
        """
        self.inputs = inputs
        self.collapsed = tuple(collapsed)
        self.expected_null_iso3 = expected_null_iso3
        self.published_dimension = published_dimension
        self._checked: set[str] = {"null_iso3"} if expected_null_iso3 is None else set()

    # -- normalized series -------------------------------------------------
    def normalized(self, name: str, collapsed: Sequence[str] | None = None) -> DataFrame:
        """One series in long form (country_region, province_state, date, <name>)."""
        c = self.collapsed if collapsed is None else tuple(collapsed)
        return normalize_series(self.inputs.series()[name], name, c)

    def alignment_findings(self, collapsed: Sequence[str] | None = None) -> DataFrame:
        c = self.collapsed if collapsed is None else tuple(collapsed)
        return series_alignment(self.inputs.series(), c)

    def aligned(self, *columns: str) -> DataFrame:
        """The three series in one long table, after the key check.

        With ``columns`` of the dimension, only its locations have rows.
        """
        self.check_series_alignment()
        locations = self.dimension.select(*LOCATION_KEY, *columns) if columns else None
        return aligned_counts({n: self.inputs.series()[n] for n in SERIES_NAMES}, self.collapsed, locations)

    @cached_property
    def observed(self) -> DataFrame:
        """Distinct location keys of the normalized confirmed series."""
        return observed_locations(self.inputs.confirmed, self.collapsed)

    # -- dimension ---------------------------------------------------------
    @cached_property
    def dimension_unchecked(self) -> DataFrame:
        built = build_dimension(self.inputs.lookup, self.inputs.display_names,
                                self.inputs.country_groups, self.observed)
        return built if self.published_dimension is None else with_published_ids(built, self.published_dimension)

    @property
    def dimension(self) -> DataFrame:
        self.validate(("lookup_coverage", "null_iso3"))
        return self.dimension_unchecked

    # -- gating checks -----------------------------------------------------
    def _findings(self, check: str) -> DataFrame:
        """One row (check, failed, detail) computed by a small aggregation."""
        if check == "series_alignment":
            r = alignment_failure(self.inputs.series(), self.collapsed)
            return r.select(F.lit(check).alias("check"), "failed",
                            F.lit("the normalized series differ in keys").alias("detail"))
        if check == "lookup_coverage":
            n = lookup_coverage(self.observed, self.inputs.lookup).limit(1) \
                .agg(F.count(F.lit(1)).alias("n"))
            return n.select(F.lit(check).alias("check"), (F.col("n") > 0).alias("failed"),
                            F.lit("a series location has no lookup row or several").alias("detail"))
        if check == "null_iso3":
            r = null_iso3(self.dimension_unchecked, self.expected_null_iso3)
            return r.select(F.lit(check).alias("check"), (~F.col("passed")).alias("failed"),
                            F.concat(F.col("null_iso3").cast("string"),
                                     F.lit(f" dimension rows lack iso3, expected "
                                           f"{self.expected_null_iso3}")).alias("detail"))
        raise ValueError(f"unknown check {check!r}")

    def validate(self, checks: Sequence[str] = ("series_alignment", "lookup_coverage",
                                                 "null_iso3")) -> None:
        """Run the gating checks not yet passed, in one Spark job.

        Raises ValidationError naming the first failed check.
        """
        todo = [c for c in checks if c not in self._checked]
        if not todo:
            return
        combined = None
        for c in todo:
            part = self._findings(c)
            combined = part if combined is None else combined.unionByName(part)
        results = {r["check"]: r for r in combined.collect()}
        for c in todo:
            if results[c]["failed"]:
                raise ValidationError(c, results[c]["detail"])
        self._checked.update(todo)

    def check_series_alignment(self) -> None:
        self.validate(("series_alignment",))

    # -- tests -------------------------------------------------------------
    @cached_property
    def estimates_by_code(self) -> DataFrame:
        """Test estimates per (iso_code, date) for codes some location carries."""
        codes = self.dimension.where(F.col("iso3").isNotNull()).select("iso3").distinct()
        return estimates_per_code(self.inputs.test_reports, codes)

    def estimates_by_location(self) -> DataFrame:
        return estimates_per_location(self.estimates_by_code, self.dimension)

    # -- fact and snapshot -------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    def fact_with(self, *columns: str) -> DataFrame:
        """The fact with some columns of the dimension."""
        self.validate()
        return build_fact(self.inputs.series(), self.dimension, self.estimates_by_code,
                          self.collapsed, columns)

    def fact_since(self, first: dt.date) -> DataFrame:
        """The fact from a day on, built from the day columns that it depends on."""
        self.validate()
        days = days_behind(self.fact_days, first)
        recent = {name: only_days(df, days) for name, df in self.inputs.series().items()}
        return build_fact(recent, self.dimension, self.estimates_by_code, self.collapsed).where(F.col("date") >= first)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Fact rows of the latest day, built from the few day columns they depend on.

        A first small job finds those days from the feed and the dimension.
        """
        self.validate()
        days = days_behind_latest(self.fact_days)
        recent = {name: only_days(df, set(days)) for name, df in self.inputs.series().items()}
        fact = build_fact(recent, self.dimension, self.estimates_by_code, self.collapsed)
        return fact.where(F.col("date") == F.lit(days[-1] if days else None))

    @property
    def fact_days(self) -> DataFrame:
        """(iso_code, date) of the fact, from the feed and the dimension alone.

        Every normalized location has a row for every day column, and the
        fact keeps those with a feed row of the location's code.
        """
        days = [day for _, day in day_columns(self.inputs.confirmed)]
        codes = self.dimension.select(F.col("iso3").alias("iso_code")).distinct()
        return tests_per_code_day(self.inputs.test_reports).join(codes, "iso_code", "left_semi").where(
            F.col("date").isin(days)).select("iso_code", "date")

    def with_dimension(self, df: DataFrame, *columns: str) -> DataFrame:
        """Rows of a fact-shaped table with dimension columns attached by lu_id."""
        dim = self.dimension.select("lu_id", *columns)
        return df.join(dim, "lu_id", "inner")
