"""Incremental update equals a rebuild, also when late reports fill old days."""

from pyspark.sql import functions as F

from cumulus.plans.build import DashboardBuild
from cumulus.plans.incremental import update_fact
from cumulus.sources.tables import RefreshInputs


def _with_feed(inputs, feed):
    return RefreshInputs(inputs.confirmed, inputs.recovered, inputs.deaths, inputs.lookup,
                         inputs.country_groups, inputs.display_names, feed)


def test_late_reports_for_earlier_days(spark, sf001, scratch):
    full = RefreshInputs.from_folder(spark, sf001)
    day = F.to_date("date", "yyyy-MM-dd")
    # The first state lacks a week of reports in the middle of the history;
    # they arrive late.
    earlier = _with_feed(full, full.test_reports.where(~day.between("2021-03-01", "2021-03-07")))
    previous_path = f"{scratch}/previous"
    DashboardBuild(earlier).fact.write.parquet(previous_path)
    previous = spark.read.parquet(previous_path)

    updated = update_fact(previous, DashboardBuild(full))
    rebuilt = DashboardBuild(full).fact
    assert updated.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(updated).count() == 0


def test_no_change_keeps_every_row(spark, sf001, scratch):
    full = RefreshInputs.from_folder(spark, sf001)
    path = f"{scratch}/previous"
    DashboardBuild(full).fact.write.parquet(path)
    previous = spark.read.parquet(path)
    updated = update_fact(previous, DashboardBuild(full))
    assert updated.exceptAll(previous).count() == 0
    assert previous.exceptAll(updated).count() == 0


def test_sparse_history_takes_context_from_far_back(spark, sf001, scratch):
    """Locations whose earlier rows are sparse still get 21 rows of context."""
    full = RefreshInputs.from_folder(spark, sf001)
    day = F.to_date("date", "yyyy-MM-dd")
    earlier = _with_feed(full, full.test_reports.where(day < "2021-06-01"))
    path = f"{scratch}/previous"
    DashboardBuild(earlier).fact.write.parquet(path)
    previous = spark.read.parquet(path)
    updated = update_fact(previous, DashboardBuild(full))
    rebuilt = DashboardBuild(full).fact
    assert updated.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(updated).count() == 0
