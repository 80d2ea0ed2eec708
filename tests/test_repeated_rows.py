"""Repeated wide rows against a brute-force count in pandas."""

import os

import pandas as pd
import pyarrow.parquet as pq

from cumulus.plans import queries as Q


def _brute_force(folder):
    out = set()
    for t in ("series_confirmed", "series_recovered", "series_deaths"):
        df = pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pandas()
        df = df.astype(object).where(pd.notna(df), None)
        groups = {}
        for row in df.itertuples(index=False):
            groups.setdefault((row.country_region, row.province_state), []).append(tuple(row))
        for (country, province), rows in groups.items():
            if len(rows) > 1:
                out.add((t, country, province, len(rows), len(set(rows)) == 1))
    return out


def test_repeated_series_rows_match_brute_force(spark, odd, sf001):
    for folder in (odd, sf001):
        got = {(r.table_name, r.country_region, r.province_state, r.copies, r.identical)
               for r in Q.repeated_series_rows(spark, folder).collect()}
        assert got == _brute_force(folder)
