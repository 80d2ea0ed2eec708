"""Reshaping wide cumulative series into long tables.

A wide series has one row per reporting location and one column per day.
Normalizing it means: key each row by (country_region, province_state),
folding the provinces of listed countries into one national row, sum the
rows of each key, and unpivot the day columns into (date, count) rows.

Wide tables have hundreds of day columns, so expressions over all of them
are passed to Spark as SQL text in one call rather than built column by
column on the driver.

Scale notes.  A wide row moves once, as one array of counts, to meet the other
rows of its location.  Locations on very many rows, such as folded countries, are
first summed in blocks of a month's day columns, with partial aggregation before the
shuffle.  Long rows, hundreds of times as many, only appear after that and are not
moved again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.days import parse_day_column
from cumulus.sources.schemas import WIDE_ID_COLUMNS

LOCATION_KEY = ["country_region", "province_state"]
DAY_KEY = LOCATION_KEY + ["date"]
SERIES_NAMES = ("confirmed", "recovered", "deaths")
#: Day columns that are summed side by side.
BLOCK_DAYS = 32
#: Locations on more rows than this are summed before their rows move.
MANY_ROWS = 1000


def day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, date) of every day column, in column order.

    Every column other than the four ids must be named ``day_YYYY_MM_DD``;
    any other name raises ValueError.
    """
    return [(c, parse_day_column(c)) for c in df.columns if c not in WIDE_ID_COLUMNS]


def only_days(df: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """The wide table without the columns of other days, which are then never read."""
    return df.select(*[c for c in df.columns if c in WIDE_ID_COLUMNS], *[c for c, d in day_columns(df) if d in days])


def province_key(collapsed: Iterable[str] = ()) -> Column:
    """province_state with NULL as '', and '' for the collapsed countries."""
    collapsed = list(collapsed)
    province = F.coalesce(F.col("province_state"), F.lit(""))
    if not collapsed:
        return province
    return F.when(F.col("country_region").isin(collapsed), F.lit("")).otherwise(province)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a wide table over the cluster.

    Each wide row unpivots into hundreds of long rows, so a source stored as
    one unsplittable file would otherwise unpivot and pre-aggregate in a
    single task.  Only the compact wide rows move.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def keyed(df: DataFrame, collapsed: Iterable[str] = ()) -> DataFrame:
    """The wide table with province_state replaced by the location key."""
    return df.withColumn("province_state", province_key(collapsed))


def sql_literal(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def stack_days(df: DataFrame, keep: Sequence[str], days: Sequence[dt.date],
               values: Mapping[str, Sequence[str]]) -> DataFrame:
    """Unpivot day columns into rows of (keep..., date, value...).

    ``values`` maps each output value column to its source columns, one per
    entry of ``days`` and in the same order.  A ``stack`` generator: narrow,
    and it keeps the partitioning of its input.
    """
    names = list(values)
    kept = [f"`{c}`" for c in keep]
    if not days:
        return df.selectExpr(*kept, "CAST(NULL AS DATE) AS date",
                             *[f"CAST(NULL AS BIGINT) AS `{n}`" for n in names]).where("false")
    args = []
    for i, day in enumerate(days):
        args.append(sql_literal(day))
        args.extend(f"`{values[n][i]}`" for n in names)
    out_names = ", ".join(["date"] + [f"`{n}`" for n in names])
    return df.selectExpr(*kept, f"stack({len(days)}, {', '.join(args)}) AS ({out_names})")


def location_cells(series: Mapping[str, DataFrame], collapsed: Iterable[str] = ()) -> DataFrame:
    """One row per location with an array of counts for each series, a place for every day of ``all_days``.

    A count is the sum of the matching cells over all rows of the location, an
    empty cell counting 0.  It is NULL only where the series lacks the location or the day.
    """
    collapsed, days = list(collapsed), all_days(series)
    tables = {name: keyed(df, collapsed) for name, df in series.items()}
    if not days:
        keys = reduce(DataFrame.unionByName, (df.select(*LOCATION_KEY) for df in tables.values()))
        return keys.distinct().select(*LOCATION_KEY, *[F.array().cast("array<bigint>").alias(n) for n in series])
    # At most one location in MANY_ROWS rows.
    many = F.broadcast(reduce(DataFrame.unionByName, (df.select(*LOCATION_KEY) for df in tables.values())).groupBy(
        *LOCATION_KEY).agg(F.count("*").alias("rows")).where(F.col("rows") > MANY_ROWS).select(*LOCATION_KEY))
    cells = {name: _cells(df, days) for name, df in series.items()}
    few = [df.join(many, LOCATION_KEY, "left_anti").selectExpr(*LOCATION_KEY, f"'{name}' AS series", f"array({', '.join(cells[name])}) AS cells")
           for name, df in tables.items()]
    summed = _summed_in_blocks({name: df.join(many, LOCATION_KEY, "left_semi") for name, df in tables.items()}, cells)
    rows = reduce(DataFrame.unionByName, [*few, summed])
    # A window moves and sorts each array once; grouping would hold them twice, before and after they move.
    location = Window.partitionBy(*LOCATION_KEY)
    found = rows.select(*LOCATION_KEY, F.row_number().over(location.orderBy("series")).alias("__row"), *[
        F.collect_list(F.when(F.col("series") == n, F.col("cells"))).over(location).alias(n) for n in series]).where("__row = 1")
    return found.select(*LOCATION_KEY, *[_added_up(n).alias(n) for n in series])


def _cells(df: DataFrame, days: Sequence[dt.date]) -> list[str]:
    """SQL for the count of a wide row on each day, NULL on days that the table lacks."""
    column = {day: f"coalesce(`{c}`, 0L)" for c, day in day_columns(df)}
    return [column.get(day, "CAST(NULL AS BIGINT)") for day in days]


def _summed_in_blocks(tables: Mapping[str, DataFrame], cells: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row of cells per location and series, summed before rows move: a location costs a row per block and map partition."""
    sums, parts = [f"v{k}" for k in range(BLOCK_DAYS)], []
    for name, df in tables.items():
        blocks = [cells[name][b:b + BLOCK_DAYS] for b in range(0, len(cells[name]), BLOCK_DAYS)]
        filled = [", ".join([str(k), *block, *["CAST(NULL AS BIGINT)"] * (BLOCK_DAYS - len(block))]) for k, block in enumerate(blocks)]
        parts.append(df.selectExpr(*LOCATION_KEY, f"'{name}' AS series", f"stack({len(filled)}, {', '.join(filled)}) AS (block, {', '.join(sums)})"))
    days = len(next(iter(cells.values())))
    per_block = reduce(DataFrame.unionByName, parts).groupBy(*LOCATION_KEY, "series", "block").agg(F.array(*[F.sum(v) for v in sums]).alias("cells"))
    return per_block.groupBy(*LOCATION_KEY, "series").agg(F.collect_list(F.struct("block", "cells")).alias("blocks")).select(
        *LOCATION_KEY, "series", F.slice(F.flatten(F.array_sort("blocks")["cells"]), 1, days).alias("cells"))


def _added_up(name: str) -> Column:
    """The arrays of a series' rows added up place by place; an empty array without rows."""
    return F.expr(f"""CASE WHEN size(`{name}`) < 2 THEN flatten(`{name}`)
        ELSE aggregate(slice(`{name}`, 2, size(`{name}`)), `{name}`[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) END""")


def all_days(series: Mapping[str, DataFrame]) -> list[dt.date]:
    """Days that any of the series has, in order."""
    return sorted({day for df in series.values() for _, day in day_columns(df)})


def cells_by_day(cells: DataFrame, days: Sequence[dt.date], names: Sequence[str], previous: bool = False,
                 more: Sequence[str] = ()) -> DataFrame:
    """The long rows of ``location_cells``: one per location and day that some series has, an absent count as NULL.

    ``previous`` adds the first series' count of the day before in ``days``; ``more`` names further columns to keep.
    """
    before = [F.get(names[0], F.col("__at") - 1).alias("previous")] if previous else []
    every = F.expr(f"posexplode(CAST(array({', '.join(map(sql_literal, days))}) AS array<date>)) AS (__at, date)")
    rows = cells.select("*", every).select(*LOCATION_KEY, "date", *[F.get(n, F.col("__at")).alias(n) for n in names], *before, *more)
    return rows.where(" or ".join(f"`{n}` is not null" for n in names))


def normalize_series(df: DataFrame, value_name: str = "confirmed",
                     collapsed: Iterable[str] = ()) -> DataFrame:
    """One wide series as long rows per (country_region, province_state, date).

    The count is the sum of the matching cells over all rows of the location
    key, a NULL cell counting 0; repeated rows add up again.  Every day column
    yields a row for every key.
    """
    series = {value_name: df}
    return cells_by_day(location_cells(series, collapsed), all_days(series), [value_name])


def unpivot_rows(df: DataFrame, value_name: str = "number") -> DataFrame:
    """One row per input row and day, nothing summed or folded.

    province_state NULL becomes ''; empty cells stay NULL; repeated input rows
    stay repeated.  A narrow operation: no shuffle.
    """
    days = day_columns(df)
    base = df.select(F.col("country_region"),
                     F.coalesce(F.col("province_state"), F.lit("")).alias("province_state"),
                     *[F.col(c) for c, _ in days])
    return stack_days(base, LOCATION_KEY, [d for _, d in days],
                      {value_name: [c for c, _ in days]})


def source_rows_per_location(df: DataFrame, collapsed: Iterable[str] = ()) -> DataFrame:
    """Distinct location keys with the number of wide rows folded into each."""
    return (keyed(df, collapsed).groupBy(*LOCATION_KEY)
            .agg(F.count(F.lit(1)).alias("source_rows")))


def observed_locations(df: DataFrame, collapsed: Iterable[str] = ()) -> DataFrame:
    """Distinct location keys of a normalized series (none without day columns)."""
    if not day_columns(df):
        return keyed(df, collapsed).select(*LOCATION_KEY).where(F.lit(False))
    return keyed(df, collapsed).select(*LOCATION_KEY).distinct()


def location_presence(series: Mapping[str, DataFrame], collapsed: Iterable[str] = ()) -> DataFrame:
    """Distinct location keys of all series with an ``in_<series>`` flag each.

    One union of the distinct keys and one aggregation.
    """
    collapsed = list(collapsed)
    names = list(series)
    flag_cols = [f"in_{n}" for n in names]
    parts = []
    for n, df in series.items():
        part = observed_locations(df, collapsed)
        for other in names:
            part = part.withColumn(f"in_{other}", F.lit(other == n))
        parts.append(part)
    locs = parts[0]
    for part in parts[1:]:
        locs = locs.unionByName(part)
    return locs.groupBy(*LOCATION_KEY).agg(*[F.bool_or(c).alias(c) for c in flag_cols])


def _all_of(columns: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c)
    return out


def alignment_failure(series: Mapping[str, DataFrame], collapsed: Iterable[str] = ()) -> DataFrame:
    """One row with ``failed``: true when the normalized key sets differ.

    The key sets are equal exactly when every location is in every series
    and, unless there are no locations at all, every series has the same
    day columns.  Day columns are compared on the driver from the schemas,
    so the Spark job only aggregates distinct locations.
    """
    day_sets = [frozenset(d for _, d in day_columns(df)) for df in series.values()]
    days_differ = len(set(day_sets)) > 1
    locs = location_presence(series, collapsed)
    flags = [f"in_{n}" for n in series]
    return locs.agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(~_all_of(flags)).alias("partial")).select(
        ((F.col("partial") > 0) | ((F.col("locations") > 0) & F.lit(days_differ))).alias("failed"))


def series_alignment(series: Mapping[str, DataFrame], collapsed: Iterable[str] = ()) -> DataFrame:
    """Keys (country_region, province_state, date) not present in every series.

    A normalized key (l, d) exists in a series exactly when location l has a
    row and d is one of its day columns.  Location presence comes from one
    union and aggregation of the distinct locations; day presence from the
    schemas.  Only locations missing somewhere expand to all days; complete
    locations expand only to the days some series lacks.
    """
    names = list(series)
    flag_cols = [f"in_{n}" for n in names]
    locs = location_presence(series, collapsed)
    all_present = _all_of(flag_cols)

    day_sets = {n: {d for _, d in day_columns(df)} for n, df in series.items()}
    all_days = sorted(set().union(*day_sets.values()))
    if not all_days:
        return locs.select(*LOCATION_KEY, F.lit(None).cast("date").alias("date"),
                           *flag_cols).where(F.lit(False))

    def day_array(day_list) -> Column:
        structs = ", ".join(
            f"named_struct('date', {sql_literal(d)}, "
            + ", ".join(f"'d_{n}', {str(d in day_sets[n]).lower()}" for n in names) + ")"
            for d in day_list)
        return F.expr(f"array({structs})")

    partial_days = [d for d in all_days if not all(d in day_sets[n] for n in names)]
    every_day = day_array(all_days)
    if partial_days:
        days_to_check = F.when(all_present, day_array(partial_days)).otherwise(every_day)
        candidates = locs
    else:
        days_to_check = every_day
        candidates = locs.where(~all_present)
    exploded = candidates.select(*LOCATION_KEY, *flag_cols,
                                 F.explode(days_to_check).alias("d"))
    out = exploded.select(
        *LOCATION_KEY, F.col("d.date").alias("date"),
        *[(F.col(f"in_{n}") & F.col(f"d.d_{n}")).alias(f"in_{n}") for n in names])
    return out.where(~_all_of(flag_cols))


def aligned_counts(series: Mapping[str, DataFrame], collapsed: Iterable[str] = (), locations: DataFrame | None = None) -> DataFrame:
    """Several series in one long table keyed by (country_region, province_state, date).

    A key missing from a series gets 0 there, so callers check
    :func:`series_alignment` first when the key sets must agree.  ``locations``
    adds its columns to the rows of the locations it has; joining it to the long rows would sort these.
    """
    cells, more = location_cells(series, collapsed), []
    if locations is not None:
        # Arrays count as small in Spark's estimates; without the hint it may send all of them to every task.
        cells, more = cells.hint("merge").join(locations, LOCATION_KEY), [c for c in locations.columns if c not in LOCATION_KEY]
    rows = cells_by_day(cells, all_days(series), list(series), more=more)
    return rows.select(*DAY_KEY, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in series], *more)
