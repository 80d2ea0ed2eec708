"""Declared schemas of the inputs.

The wide series have a dynamic schema: four id columns followed by one
cumulative count column per day, named ``day_YYYY_MM_DD``.  Every other input
has a fixed schema declared here, so a drifting source fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

# Id columns of a wide series, in source order.
WIDE_ID_COLUMNS = ("province_state", "country_region", "lat", "long")

WIDE_ID_SCHEMA = StructType([
    StructField("province_state", StringType()),
    StructField("country_region", StringType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
])

LOOKUP_SCHEMA = StructType([
    StructField("UID", LongType()),
    StructField("iso2", StringType()),
    StructField("iso3", StringType()),
    StructField("code3", IntegerType()),
    StructField("Admin2", StringType()),
    StructField("Province_State", StringType()),
    StructField("Country_Region", StringType()),
    StructField("Lat", DoubleType()),
    StructField("Long_", DoubleType()),
    StructField("Combined_Key", StringType()),
    StructField("Population", LongType()),
])

COUNTRY_GROUPS_SCHEMA = StructType([
    StructField("iso2", StringType()),
    StructField("country_group", StringType()),
])

DISPLAY_NAMES_SCHEMA = StructType([
    StructField("country_region", StringType()),
    StructField("country_region_map", StringType()),
])

TEST_REPORTS_SCHEMA = StructType([
    StructField("iso_code", StringType()),
    StructField("continent", StringType()),
    StructField("location", StringType()),
    StructField("date", StringType()),
    StructField("total_cases", DoubleType()),
    StructField("new_cases", DoubleType()),
    StructField("total_deaths", DoubleType()),
    StructField("new_deaths", DoubleType()),
    StructField("total_tests", DoubleType()),
    StructField("new_tests", DoubleType()),
    StructField("positive_rate", DoubleType()),
    StructField("tests_per_case", DoubleType()),
    StructField("tests_units", StringType()),
    StructField("population", DoubleType()),
])
