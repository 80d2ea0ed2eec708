"""A refresh that sets faulty locations aside instead of stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.reshape import LOCATION_KEY, SERIES_NAMES, keyed, location_presence
from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs


def location_faults(inputs: RefreshInputs, collapsed: tuple[str, ...]) -> DataFrame:
    """Every location of any series: ``in_all_series``, ``lookup_rows``, and ``published``, true for sound ones.

    A sound location is in all series and on exactly one lookup row.
    """
    lookup = inputs.lookup.groupBy(F.col("Country_Region").alias("country_region"), F.coalesce("Province_State", F.lit("")).alias("province_state")).agg(
        F.count("*").alias("lookup_rows"))
    found = location_presence(inputs.series(), collapsed).join(lookup, LOCATION_KEY, "left")
    everywhere = F.expr(" and ".join(f"in_{name}" for name in SERIES_NAMES))
    rows = F.coalesce("lookup_rows", F.lit(0))
    return found.select(*LOCATION_KEY, everywhere.alias("in_all_series"), rows.alias("lookup_rows"), (everywhere & (rows == 1)).alias("published"))


def sound_build(build: DashboardBuild, faults: DataFrame) -> DashboardBuild:
    """The refresh of the sound locations alone; ids still count all lookup rows."""
    sound, old = faults.where("published").select(*LOCATION_KEY), build.inputs
    series = [keyed(df, build.collapsed).join(sound, LOCATION_KEY, "left_semi") for df in old.series().values()]
    inputs = RefreshInputs(*series, old.lookup, old.country_groups, old.display_names, old.test_reports)
    return DashboardBuild(inputs, build.collapsed, expected_null_iso3=None)


def with_reasons(faults: DataFrame) -> DataFrame:
    """The locations set aside, with the reasons in words."""
    missing, lookup = F.when(~F.col("in_all_series"), "not in every series"), F.when(
        F.col("lookup_rows") != 1, F.concat(F.lit("lookup rows: "), F.col("lookup_rows").cast("string")))
    return faults.where("not published").withColumn("reasons", F.concat_ws("; ", missing, lookup))
