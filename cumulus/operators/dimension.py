"""The location dimension.

Lookup rows of observed locations, each with a stable id (``lu_id``), the
name a map needs and the country group.  ``lu_id`` is the 0-based position of
the row among *all* lookup rows ordered by ``UID``, assigned before the
lookup is restricted to observed locations, so published ids have gaps but
never change when other locations come or go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.session import checkpoint_root

# Columns of the lookup that pass through to the dimension unchanged.
LOOKUP_PASSTHROUGH = ["UID", "iso2", "iso3", "code3", "Admin2", "Lat", "Long_",
                      "Combined_Key", "Population"]

DIMENSION_COLUMNS = LOOKUP_PASSTHROUGH + ["province_state", "country_region", "lu_id",
                                          "country_region_map", "country_group"]

def positional_ids(df: DataFrame, *order: str, id_col: str = "lu_id") -> DataFrame:
    """Add ``id_col``: the 0-based position of each row in the order of some columns, nulls first.

    The columns together should be unique.  Rows are sorted by ranges of their values, numbered within
    each range in parallel, and shifted by the number of rows in earlier ranges.
    """
    # The sorted rows are written once: ranges are drawn anew each time they are computed.
    checkpoint_root(df.sparkSession)
    rows = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    # Such an id has the number of its range above 33 bits that count the rows in it.
    ranges = rows.groupBy(F.shiftright("__at", 33).alias("__range")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per range.
    return (rows.join(F.broadcast(offsets), F.shiftright("__at", 33) == F.col("__range"))
            .withColumn(id_col, F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("__offset"))
            .drop("__at", "__range", "__offset"))


def keyed_lookup(lookup: DataFrame) -> DataFrame:
    """The lookup keyed like normalized series: province NULL as ''."""
    return lookup.select(
        *LOOKUP_PASSTHROUGH,
        F.coalesce(F.col("Province_State"), F.lit("")).alias("province_state"),
        F.col("Country_Region").alias("country_region"))


def build_dimension(lookup: DataFrame, display_names: DataFrame, country_groups: DataFrame,
                    observed: DataFrame) -> DataFrame:
    """Lookup rows whose (country_region, province_state) is observed.

    ``observed`` holds the distinct location keys of the normalized series.
    country_region_map falls back to country_region; country_group is '' for
    countries outside every group (and for a NULL iso2).  Display names and
    groups that match nothing add nothing.
    """
    ids = positional_ids(keyed_lookup(lookup), "UID")
    # Display names and groups are small reference tables; Spark broadcasts
    # them when its size estimate is under the broadcast threshold and falls
    # back to a shuffle join otherwise.
    names = display_names.select("country_region", "country_region_map")
    groups = country_groups.select("iso2", "country_group")
    dim = (ids.join(observed, ["country_region", "province_state"], "left_semi")
           .join(names, "country_region", "left")
           .join(groups, "iso2", "left"))
    return dim.select(
        *LOOKUP_PASSTHROUGH, "province_state", "country_region", "lu_id",
        F.coalesce(F.col("country_region_map"), F.col("country_region")).alias("country_region_map"),
        F.coalesce(F.col("country_group"), F.lit("")).alias("country_group"))


def with_published_ids(dimension: DataFrame, published: DataFrame) -> DataFrame:
    """The dimension under ids published before, so that facts with those ids stay valid.

    A UID that ``published`` has keeps its lu_id.  New ones get the numbers that
    follow the greatest published one, in the order of UID.
    """
    kept = dimension.drop("lu_id").join(published.select("UID", "lu_id"), "UID", "left")
    next_id = published.agg(F.coalesce(F.max("lu_id") + 1, F.lit(0)).alias("__next"))
    new = positional_ids(kept.where("lu_id is null"), "UID").join(F.broadcast(next_id)).withColumn("lu_id", F.col("lu_id") + F.col("__next"))
    return kept.where("lu_id is not null").select(*DIMENSION_COLUMNS).unionByName(new.select(*DIMENSION_COLUMNS))
