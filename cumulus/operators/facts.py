"""The daily fact, its lags and the latest-day snapshot.

Plan shape (per refresh):

1. the three wide series are summed to one row of arrays per location;
2. the dimension is joined to these on the location key;
3. the days of each country code, with their test estimates, are joined on
   iso3.  They are bounded by codes x days, and carry the places of the days
   that a row looks back on, so every lag is read from the arrays of its own
   location.  Long rows come out of this join complete and are not moved.

Lags count rows, not days, and fill both absent and NULL predecessors with 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.measures import active_cases, presumed_recovered
from cumulus.operators.reshape import LOCATION_KEY, SERIES_NAMES, all_days, location_cells, sql_literal

# Horizon after which a case not recorded as resolved is presumed recovered.
RECOVERY_HORIZON_ROWS = 21
LAG_PERIODS = (1, 7)
# Rows of a location that one fact row depends on: itself, the longest lag,
# and the horizon behind the row that lag reaches.
ROWS_BEHIND = 1 + max(LAG_PERIODS) + RECOVERY_HORIZON_ROWS
LAGGED_COLUMNS = ("confirmed", "recovered", "deaths", "tested", "active",
                  "tested_is_extrapolated")

FACT_COLUMNS = [
    "lu_id", "country_region", "province_state", "date", "confirmed", "recovered", "deaths",
    "tested", "tested_reported", "tested_announced", "tested_extrapolated",
    "tested_is_extrapolated", "lag_21_confirmed", "probably_recovered", "active",
] + [f"lag_{n}_{c}" for n in LAG_PERIODS for c in LAGGED_COLUMNS]
FACT_SCHEMA = ", ".join(c + " " + ("string" if c in LOCATION_KEY else "date" if c == "date" else
                                   "int" if c.endswith("is_extrapolated") else "long") for c in FACT_COLUMNS)


def lag_filled(column: str, n: int, window) -> Column:
    """Value n rows earlier in the window, 0 when absent or NULL."""
    return F.coalesce(F.lag(F.col(column), n).over(window), F.lit(0))


def add_lags(df: DataFrame, columns: Sequence[str], periods: Iterable[int],
             keys: Sequence[str], order: str = "date") -> DataFrame:
    """Add ``lag_<n>_<column>`` for every column and period, 0-filled."""
    w = Window.partitionBy(*keys).orderBy(order)
    lags = [lag_filled(c, n, w).cast(df.schema[c].dataType).alias(f"lag_{n}_{c}")
            for n in periods for c in columns]
    return df.select("*", *lags)


BASE_COLUMNS = FACT_COLUMNS[:12]


def code_days(per_code: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The days of every code with test estimates, their lags, and where counts of this and earlier rows are.

    ``at_<n>`` is the place in ``days`` of the code's row ``n`` rows earlier, NULL where there is none.
    """
    places = F.expr(f"array_position(CAST(array({', '.join(map(sql_literal, days))}) AS array<date>), date) - 1")
    rows = per_code.withColumnRenamed("iso_code", "iso3").withColumn("at_0", places.cast("int")).where("at_0 >= 0")
    in_order = Window.partitionBy("iso3").orderBy("date")
    back = sorted({n + h for n in (0, *LAG_PERIODS) for h in (0, RECOVERY_HORIZON_ROWS)} - {0})
    lags = [lag_filled(c, n, in_order).cast(rows.schema[c].dataType).alias(f"lag_{n}_{c}")
            for n in LAG_PERIODS for c in LAGGED_COLUMNS if c in rows.columns]
    return rows.select("*", *lags, *[F.lag("at_0", n).over(in_order).alias(f"at_{n}") for n in back])


def build_fact(series: Mapping[str, DataFrame], dimension: DataFrame, per_code: DataFrame,
               collapsed: Iterable[str], more: Sequence[str] = ()) -> DataFrame:
    """The daily fact: one row per location and day with counts and an estimate.

    ``series`` maps confirmed, recovered and deaths to their wide tables
    (already checked for aligned keys); ``dimension`` is unique on the
    location key; ``per_code`` holds the test estimates per (iso_code, date),
    unique on them.  Locations without a dimension row and days without an estimate drop.
    ``more`` names columns of the dimension or the estimates to add; joining them to the long rows would move these.
    """
    series = {n: series[n] for n in SERIES_NAMES}
    # Arrays count as small in Spark's estimates; without the hint it may send all of them to every task.
    cells = location_cells(series, collapsed).hint("merge").join(dimension.select(
        *LOCATION_KEY, *dict.fromkeys(["lu_id", "iso3", *[c for c in more if c in dimension.columns]])), LOCATION_KEY)
    rows = cells.join(code_days(per_code, all_days(series)), "iso3")

    def count(name: str, back: int) -> Column:
        return F.coalesce(F.get(name, F.col(f"at_{back}")), F.lit(0))

    def presumed(back: int) -> Column:
        return presumed_recovered(count("confirmed", back + RECOVERY_HORIZON_ROWS), *[count(n, back) for n in SERIES_NAMES])

    def active(back: int) -> Column:
        return active_cases(count("confirmed", back), count("deaths", back), count("recovered", back), presumed(back))

    made = {n: count(n, 0) for n in SERIES_NAMES} | {
        "lag_21_confirmed": count("confirmed", RECOVERY_HORIZON_ROWS), "probably_recovered": presumed(0), "active": active(0)}
    for n in LAG_PERIODS:
        made |= {f"lag_{n}_{name}": count(name, n) for name in SERIES_NAMES} | {f"lag_{n}_active": active(n)}
    return rows.select([made[c].alias(c) if c in made else F.col(c) for c in [*FACT_COLUMNS, *more]])


def location_histories(series: Mapping[str, DataFrame], dimension: DataFrame, code_days: DataFrame,
                       collapsed: Iterable[str]) -> DataFrame:
    """The counts of the daily fact with one row per location: an array for each series, a place for every fact row by date.

    ``code_days`` has one row per (iso_code, date) of the fact.
    """
    series = {n: series[n] for n in SERIES_NAMES}
    places = F.expr(f"array_position(CAST(array({', '.join(map(sql_literal, all_days(series)))}) AS array<date>), date) - 1")
    codes = code_days.select(F.col("iso_code").alias("iso3"), places.cast("int").alias("at")).where("at >= 0").groupBy("iso3").agg(
        F.sort_array(F.collect_list("at")).alias("places"))
    cells = location_cells(series, collapsed).hint("merge").join(dimension.select(*LOCATION_KEY, "lu_id", "iso3"), LOCATION_KEY)
    rows = cells.join(codes, "iso3")
    return rows.select("lu_id", *LOCATION_KEY, *[
        F.expr(f"transform(places, at -> coalesce(get(`{n}`, at), 0L))").alias(n) for n in SERIES_NAMES])


def latest_day(fact: DataFrame) -> DataFrame:
    """Rows on the greatest date of a whole written fact.

    Locations whose last row is earlier are absent.  The greatest date is a
    one-row aggregate joined back by broadcast.
    """
    top = fact.agg(F.max("date").alias("__max_date"))
    return (fact.join(F.broadcast(top), F.col("date") == F.col("__max_date"), "left_semi"))


def days_behind_latest(code_days: DataFrame, rows: int = ROWS_BEHIND) -> list[dt.date]:
    """The days that fact rows on the latest day depend on, in order; the last one is that day.

    ``code_days`` has one row per (iso_code, date) of the fact.  A location has
    a row on each day of its code, so these are the last ``rows`` days of every
    code that reaches the latest day.  At most as many days as the series have
    come back.
    """
    newest_first = Window.partitionBy("iso_code").orderBy(F.col("date").desc())
    recent = code_days.select("date", F.row_number().over(newest_first).alias("back"),
                              F.first("date").over(newest_first).alias("last_day")).where(F.col("back") <= rows)
    found = recent.groupBy("last_day").agg(F.sort_array(F.collect_set("date")).alias("days")).orderBy(
        F.col("last_day").desc()).first()
    return found["days"] if found else []


def days_behind(code_days: DataFrame, first: dt.date) -> set[dt.date]:
    """The days that fact rows from ``first`` on depend on; at most as many as the series have."""
    newest_first = Window.partitionBy("iso_code").orderBy(F.col("date").desc())
    before = code_days.where(F.col("date") < first).withColumn("back", F.row_number().over(newest_first)).where(F.col("back") < ROWS_BEHIND)
    found = before.select("date").unionByName(code_days.where(F.col("date") >= first).select("date")).distinct()
    return {r["date"] for r in found.collect()}


def fact_without_tests(series: Mapping[str, DataFrame], dimension: DataFrame,
                       collapsed: Iterable[str] = ()) -> DataFrame:
    """Outer-aligned counts with the dimension, without tests.

    Every location and day of any series has a row; missing counts are 0.
    lu_id comes from the dimension where the confirmed series has that
    location and day, and is -1 elsewhere.  active = confirmed - deaths -
    recovered.  Lags of 1 and 7 rows per location key; rows where no count is
    above 0 drop.
    """
    series = {n: series[n] for n in SERIES_NAMES}
    cells = location_cells(series, collapsed).join(dimension.select(*LOCATION_KEY, "lu_id"), LOCATION_KEY, "left")
    # The location's own days in order, so that a lag is an earlier place in the array.
    days = F.expr(f"CAST(array({', '.join(map(sql_literal, all_days(series)))}) AS array<date>)")
    zipped = F.arrays_zip(days.alias("date"), *SERIES_NAMES)
    there = F.filter(zipped, lambda x: F.coalesce(*[x[n] for n in SERIES_NAMES]).isNotNull())
    rows = cells.select("lu_id", *LOCATION_KEY, there.alias("days")).select("*", F.posexplode("days").alias("at", "day"))

    def count(name: str, back: int) -> Column:
        day = F.get("days", F.col("at") - back) if back else F.col("day")
        if name == "active":
            return active_cases(count("confirmed", back), count("deaths", back), count("recovered", back))
        return F.coalesce(day[name], F.lit(0))

    counts = ("confirmed", "active", "deaths", "recovered")
    lagged = ("confirmed", "recovered", "deaths", "active")
    lu_id = F.when(F.col("day.confirmed").isNotNull(), F.col("lu_id"))
    return rows.select(
        F.coalesce(lu_id, F.lit(-1)).cast("long").alias("lu_id"), *LOCATION_KEY, F.col("day.date").alias("date"),
        *[count(c, 0).alias(c) for c in counts],
        *[count(c, n).alias(f"lag_{n}_{c}") for n in LAG_PERIODS for c in lagged]).where(F.greatest(*counts) > 0)
