"""CSV/TSV inputs read into the same tables as parquet."""

import os

import pyarrow.parquet as pq
import pytest

from cumulus.functions.days import parse_day_column
from cumulus.operators.reshape import normalize_series
from cumulus.sources.tables import read_wide_series
from cumulus.sources.text import (display_names_table, read_country_groups_tsv,
                                  read_series_csv)

from compare import rows_of


def _as_published_csv(folder, target):
    df = pq.read_table(os.path.join(folder, "series_confirmed.parquet")).to_pandas()
    ids = {"province_state": "Province/State", "country_region": "Country/Region",
           "lat": "Lat", "long": "Long"}
    renamed = {}
    for c in df.columns:
        if c in ids:
            renamed[c] = ids[c]
        else:
            d = parse_day_column(c)
            renamed[c] = f"{d.month}/{d.day}/{d.year % 100}"
    df.rename(columns=renamed).to_csv(target, index=False, float_format="%.10g")


def test_wide_csv_normalizes_like_parquet(spark, sf0001, scratch):
    path = os.path.join(scratch, "confirmed.csv")
    _as_published_csv(sf0001, path)
    from_csv = normalize_series(read_series_csv(spark, path), "confirmed", ["Ostrand"])
    from_parquet = normalize_series(read_wide_series(spark, os.path.join(sf0001, "series_confirmed.parquet")),
                                    "confirmed", ["Ostrand"])
    cols = from_parquet.columns
    assert rows_of(from_csv.toPandas(), cols) == rows_of(from_parquet.toPandas(), cols)


def test_bad_day_header_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("Province/State,Country/Region,Lat,Long,1/22/20,total\n,A,0,0,1,2\n")
    with pytest.raises(ValueError):
        read_series_csv(spark, path)


def test_group_tsv_keeps_na_as_a_code(spark, scratch):
    path = os.path.join(scratch, "groups.tsv")
    with open(path, "w") as fh:
        fh.write("iso2\tcountry_group\nNA\tEurope\nOS\tEurope\n")
    rows = {r.iso2 for r in read_country_groups_tsv(spark, path).collect()}
    assert rows == {"NA", "OS"}


def test_inline_display_names(spark):
    df = display_names_table(spark, {"Cote Verrin": "Côte Verrin"})
    assert df.first().country_region_map == "Côte Verrin"
