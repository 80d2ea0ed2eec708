"""Published history: how it is stored, and that its rows stay where they are when it is updated."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cumulus.operators.facts import FACT_COLUMNS, FACT_SCHEMA
from cumulus.plans.build import DashboardBuild
from cumulus.plans.incremental import fact_changes, update_fact
from cumulus.plans.publish import publish, read_published, write_history
from cumulus.sources.tables import RefreshInputs

DAYS = [dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.date(2021, 3, 1)]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def some_fact(spark, rows):
    """Rows of (lu_id, date, confirmed)."""
    df = spark.createDataFrame(rows, "lu_id long, date date, confirmed long")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in FACT_COLUMNS]).to(
        spark.createDataFrame([], FACT_SCHEMA).schema).fillna("x", ["country_region", "province_state"])


def test_running_totals_are_stored_as_differences(spark, scratch):
    fact = some_fact(spark, [(n, day, 10**9 + n) for n in range(300) for day in DAYS])
    publish(spark, {"fact": fact}, scratch, dt.datetime(2021, 3, 1))
    assert read_published(spark, scratch, "fact").exceptAll(fact).isEmpty()
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/attempt=*/fact/*.parquet")]
    groups = [m.row_group(0) for m in files if m.num_rows]
    assert groups and all("DELTA_BINARY_PACKED" in g.column(FACT_COLUMNS.index("confirmed")).encodings for g in groups)


def test_rates_are_stored_as_a_list_of_distinct_values(spark, scratch):
    write_history(spark.range(3000).selectExpr("(id % 7) / 9D AS growth_day_active"), f"{scratch}/rates")
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/rates/*.parquet")]
    assert all("RLE_DICTIONARY" in m.row_group(0).column(0).encodings for m in files if m.num_rows)


def test_days_of_two_facts_are_compared_side_by_side(spark):
    old = some_fact(spark, [(1, DAYS[0], 1), (1, DAYS[1], 1), (2, DAYS[1], 1), (70, DAYS[0], 4)])
    new = some_fact(spark, [(1, DAYS[0], 1), (1, DAYS[1], 2), (1, DAYS[2], 3), (70, DAYS[0], 4)])
    got = fact_changes(old, new)
    assert sorted(map(tuple, got.collect())) == [(1, "x", "x", 1, 0, 1, DAYS[1], DAYS[2]), (2, "x", "x", 0, 1, 0, DAYS[1], DAYS[1])]
    moved = [line for line in executed(got).splitlines() if "hashpartitioning(lu_id" in line]
    assert moved and not any("date" in line for line in moved)


def test_an_update_reads_published_rows_once(spark, sf0001, scratch):
    full = RefreshInputs.from_folder(spark, sf0001)
    earlier = RefreshInputs(*full.series().values(), full.lookup, full.country_groups, full.display_names,
                            full.test_reports.where("date < '2021-06-10'"))
    DashboardBuild(earlier).fact.write.parquet(f"{scratch}/fact")
    updated = update_fact(spark.read.parquet(f"{scratch}/fact"), DashboardBuild(full))
    assert updated._jdf.queryExecution().optimizedPlan().toString().count("Relation [lu_id") == 1
    rebuilt = DashboardBuild(full).fact
    assert updated.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(updated).isEmpty()
