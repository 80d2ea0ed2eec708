"""Incremental refresh: update a published fact with new data.

A new day (or a late report, or a revised count) changes only the tail of
the history: the rows from the first changed row on.  Estimates
earlier in the series keep their anchors, and lags only look back, so every
row before that point is unchanged.  The update therefore

1. compares the fact of the new inputs with the published one by a digest per
   month, and takes the first month in which a row was added, changed or removed;
2. keeps published rows before that month, and builds later ones from the day
   columns that they depend on.

Facts are many times larger than their inputs, so none of their rows are moved
between machines.

The result equals a rebuild from scratch row for row.  It is written as a
new version next to the previous one (see :mod:`cumulus.plans.publish`), so
a stop during the update leaves the previous version current and a rerun
recomputes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.facts import BASE_COLUMNS, FACT_COLUMNS, latest_day
from cumulus.operators.joins import digest
from cumulus.operators.reshape import LOCATION_KEY
from cumulus.plans.build import DashboardBuild
from cumulus.plans.publish import publish, read_published


def first_changed_month(previous: DataFrame, new: DataFrame) -> dt.date | None:
    """The first month in which a base row was added, changed or removed.

    Counts and estimates decide; all other columns follow from them.
    """
    def months(fact: DataFrame, name: str) -> DataFrame:
        return fact.groupBy(F.trunc("date", "month").alias("month")).agg(digest(BASE_COLUMNS).alias(name))

    both = months(new, "new").join(months(previous, "old"), "month", "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).agg(F.min("month")).first()[0]


def _by_month(fact: DataFrame, name: str) -> DataFrame:
    """Per lu_id and month: a hash of each day's row, NULL where there is none.

    The rows of a month are put side by side before they move, in a tenth of their space.
    """
    figures = F.xxhash64(*[c for c in FACT_COLUMNS if c not in ("lu_id", "date")])
    rows = fact.select("lu_id", F.trunc("date", "month").alias("month"), F.dayofmonth("date").alias("day"), figures.alias("figures"))
    days = rows.groupBy("lu_id", "month").agg(*[F.max(F.when(F.col("day") == k, F.col("figures"))).alias(f"d{k}") for k in range(1, 32)])
    return days.select("lu_id", "month", F.array(*[f"d{k}" for k in range(1, 32)]).alias(name))


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per location: fact rows added, removed and changed, and the first and last such day.

    Locations without a difference have no row.  Both facts are unique on lu_id and date.
    """
    both = _by_month(new, "new").join(_by_month(old, "old"), ["lu_id", "month"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    # A month that only one fact has is an empty array here.
    sides = [F.coalesce(side, F.array().cast("array<bigint>")).alias(side) for side in ("old", "new")]
    days = both.select("lu_id", "month", F.posexplode(F.arrays_zip(*sides)).alias("at", "day")).select(
        "lu_id", F.date_add("month", F.col("at")).alias("date"), "day.old", "day.new").where(~F.col("old").eqNullSafe(F.col("new")))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    changes = days.groupBy("lu_id").agg(
        F.count_if(added).alias("rows_added"), F.count_if(removed).alias("rows_removed"),
        F.count_if(~added & ~removed).alias("rows_changed"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    # The newer name of a location; its counts are not read for this.
    names = [fact.select("lu_id", F.lit(at).alias("at"), *LOCATION_KEY).distinct() for at, fact in enumerate((old, new))]
    newest = names[0].unionByName(names[1]).groupBy("lu_id").agg(F.max(F.struct("at", *LOCATION_KEY)).alias("name"))
    return changes.join(newest, "lu_id").select(
        "lu_id", *[F.col(f"name.{c}").alias(c) for c in LOCATION_KEY], "rows_added", "rows_removed", "rows_changed", "first_date", "last_date")


def update_fact(previous: DataFrame, build: DashboardBuild) -> DataFrame:
    """The fact after applying new inputs (held by ``build``) to ``previous``."""
    first = first_changed_month(previous, build.fact)
    if first is None:
        return previous.select(*FACT_COLUMNS)
    return previous.where(F.col("date") < first).select(*FACT_COLUMNS).unionByName(build.fact_since(first).select(*FACT_COLUMNS))


def update_published(spark: SparkSession, build: DashboardBuild, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Update the published fact with new inputs and publish it with its dimension and snapshot.

    The published tables are only read, so an update that stops can run again.
    Returns the manifest.
    """
    fact = update_fact(read_published(spark, out_dir, "fact"), build)
    return publish(spark, {"dimension": build.dimension, "fact": fact,
                           "snapshot": lambda written: latest_day(written["fact"])}, out_dir, run_ts)
