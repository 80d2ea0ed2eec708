"""Readers for the same inputs published as CSV/TSV text.

Public epidemic feeds publish the wide series as CSV with id columns
``Province/State``, ``Country/Region``, ``Lat``, ``Long`` and one column per
day headed ``M/d/yy`` (``1/22/20``).  These readers map such files onto the
parquet layout the jobs use: snake-case ids and ``day_YYYY_MM_DD`` columns,
all counts as long.  Only empty fields are NULL: text such as ``NA`` (a valid
country code) stays text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cumulus.functions.days import day_column_name, parse_slash_date
from cumulus.sources.schemas import (COUNTRY_GROUPS_SCHEMA, DISPLAY_NAMES_SCHEMA, LOOKUP_SCHEMA,
                                     TEST_REPORTS_SCHEMA)
from cumulus.sources.tables import SERIES_TABLES, RefreshInputs, conform, conform_wide

# Id columns of the published wide CSV and their names here.
CSV_ID_COLUMNS = {"Province/State": "province_state", "Country/Region": "country_region",
                  "Lat": "lat", "Long": "long"}


def _csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """All fields as text; quoted fields may hold line breaks."""
    return (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))


def _table(spark: SparkSession, path: str, schema: StructType, required: list[str], sep: str = ",") -> DataFrame:
    """Columns by their header, typed as declared; an empty field of a ``required`` text column is ''."""
    return conform(_csv(spark, path, sep), schema).fillna("", required)


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """A wide series from CSV, renamed and typed like the parquet inputs.

    Every header other than the four ids must be a ``M/d/yy`` day; any other
    header raises ValueError.  The header is read from the file's schema
    (all columns as text), never from its rows.
    """
    raw = _csv(spark, path)
    exprs = []
    for c in raw.columns:
        if c in CSV_ID_COLUMNS:
            exprs.append(f"`{c}` AS `{CSV_ID_COLUMNS[c]}`")
        else:
            exprs.append(f"`{c}` AS `{day_column_name(parse_slash_date(c))}`")
    return conform_wide(raw.selectExpr(*exprs)).fillna("", ["country_region"])


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The location lookup as CSV."""
    return _table(spark, path, LOOKUP_SCHEMA, ["Country_Region", "Combined_Key"])


def read_display_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """Display-name overrides as CSV."""
    return _table(spark, path, DISPLAY_NAMES_SCHEMA, DISPLAY_NAMES_SCHEMA.names)


def read_country_groups_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The country-group list as tab-separated text with a header."""
    return _table(spark, path, COUNTRY_GROUPS_SCHEMA, COUNTRY_GROUPS_SCHEMA.names, sep="\t")


def read_test_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The testing feed as CSV, read with its declared schema."""
    return _table(spark, path, TEST_REPORTS_SCHEMA, ["location", "date"])


def text_inputs(spark: SparkSession, folder: str) -> RefreshInputs:
    """The inputs of a refresh as text: ``country_groups.tsv``, and ``<table>.csv`` for the other tables."""
    folder = folder.rstrip("/")
    return RefreshInputs(
        **{n: (lambda t=t: read_series_csv(spark, f"{folder}/{t}.csv")) for n, t in SERIES_TABLES.items()},
        lookup=lambda: read_lookup_csv(spark, f"{folder}/location_lookup.csv"),
        country_groups=lambda: read_country_groups_tsv(spark, f"{folder}/country_groups.tsv"),
        display_names=lambda: read_display_names_csv(spark, f"{folder}/display_names.csv"),
        test_reports=lambda: read_test_reports_csv(spark, f"{folder}/test_reports.csv"))


def display_names_table(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Display-name overrides given inline as {country_region: map name}."""
    return spark.createDataFrame(sorted(names.items()), DISPLAY_NAMES_SCHEMA)
