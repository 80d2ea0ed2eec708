"""Readers for the inputs of a refresh.

Parquet is the native format.  The same inputs can also come as CSV/TSV
exports (the shape public epidemic feeds are published in); see
:mod:`cumulus.sources.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.functions.days import parse_day_column
from cumulus.sources.schemas import (COUNTRY_GROUPS_SCHEMA,
                                     DISPLAY_NAMES_SCHEMA, LOOKUP_SCHEMA,
                                     TEST_REPORTS_SCHEMA, WIDE_ID_COLUMNS,
                                     WIDE_ID_SCHEMA)

SERIES_TABLES = {
    "confirmed": "series_confirmed",
    "recovered": "series_recovered",
    "deaths": "series_deaths",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns with their declared types.

    A missing column raises; extra columns are dropped; types are cast, so a
    source that stores a count as int32 still yields a long.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_wide(df: DataFrame) -> DataFrame:
    """Validate a wide series and give all day columns one integer type.

    Every column except the four ids must be a ``day_YYYY_MM_DD`` day; any
    other name raises ValueError.  Day columns are cast to long.
    """
    day_cols = [c for c in df.columns if c not in WIDE_ID_COLUMNS]
    for c in day_cols:
        parse_day_column(c)
    # One projection passed as SQL text: building hundreds of Column objects
    # one by one costs far more driver time than the job itself.
    ids = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
           for f in WIDE_ID_SCHEMA.fields]
    return df.selectExpr(*ids, *[f"CAST(`{c}` AS BIGINT) AS `{c}`" for c in day_cols])


def read_wide_series(spark: SparkSession, path: str) -> DataFrame:
    return conform_wide(spark.read.parquet(path))


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), LOOKUP_SCHEMA)


def read_country_groups(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), COUNTRY_GROUPS_SCHEMA)


def read_display_names(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), DISPLAY_NAMES_SCHEMA)


def read_test_reports(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), TEST_REPORTS_SCHEMA)


_INPUT_NAMES = ("confirmed", "recovered", "deaths", "lookup", "country_groups",
                "display_names", "test_reports")


class RefreshInputs:
    """The seven inputs of a refresh.

    Each input is a DataFrame, or a function returning one that is called on
    first use, so a job reads only the tables it needs.
    """

    def __init__(self, confirmed, recovered, deaths, lookup, country_groups, display_names,
                 test_reports):
        self._sources = dict(zip(_INPUT_NAMES, (confirmed, recovered, deaths, lookup,
                                                country_groups, display_names, test_reports)))
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source() if callable(source) else source
        return self._frames[name]

    confirmed = property(lambda self: self._get("confirmed"))
    recovered = property(lambda self: self._get("recovered"))
    deaths = property(lambda self: self._get("deaths"))
    lookup = property(lambda self: self._get("lookup"))
    country_groups = property(lambda self: self._get("country_groups"))
    display_names = property(lambda self: self._get("display_names"))
    test_reports = property(lambda self: self._get("test_reports"))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RefreshInputs":
        """Inputs read from ``folder/<table>.parquet`` when first used."""
        def reader(fn, name):
            return lambda: fn(spark, table_path(folder, name))
        return cls(
            confirmed=reader(read_wide_series, "series_confirmed"),
            recovered=reader(read_wide_series, "series_recovered"),
            deaths=reader(read_wide_series, "series_deaths"),
            lookup=reader(read_lookup, "location_lookup"),
            country_groups=reader(read_country_groups, "country_groups"),
            display_names=reader(read_display_names, "display_names"),
            test_reports=reader(read_test_reports, "test_reports"),
        )

    def series(self) -> dict[str, DataFrame]:
        return {"confirmed": self.confirmed, "recovered": self.recovered,
                "deaths": self.deaths}
