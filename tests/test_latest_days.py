"""The latest day comes from a few day columns and equals that of the whole fact."""

import re

import pytest

from cumulus.operators.facts import ROWS_BEHIND, latest_day
from cumulus.plans import queries as Q
from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs


def _with_feed(inputs, feed):
    return RefreshInputs(inputs.confirmed, inputs.recovered, inputs.deaths, inputs.lookup,
                         inputs.country_groups, inputs.display_names, feed)


@pytest.mark.parametrize("kept", ["true", "crc32(iso_code) % 3 > 0 or date < '2021-06-10'",
                                  "crc32(iso_code || date) % 4 = 0", "false"])
def test_snapshot_equals_latest_day_of_whole_fact(spark, sf0001, kept):
    """Also where codes report on some days only, stop early, or don't report at all."""
    full = RefreshInputs.from_folder(spark, sf0001)
    b = DashboardBuild(_with_feed(full, full.test_reports.where(kept)))
    snapshot, expected = b.snapshot.toPandas(), latest_day(b.fact).toPandas()
    by = ["lu_id"]
    assert snapshot.sort_values(by).reset_index(drop=True).equals(expected.sort_values(by).reset_index(drop=True))
    assert len(snapshot) > 0 or kept == "false"


def test_latest_jobs_read_few_day_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    try:
        plan = Q.latest_growth_by_country(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = re.findall(r"ReadSchema: (.*)", plan)
    days = {day for schema in read for day in re.findall(r"day_\d{4}_\d\d_\d\d", schema)}
    assert ROWS_BEHIND <= len(days) < 2 * ROWS_BEHIND
