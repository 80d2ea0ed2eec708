"""Going back to an earlier version, removing old ones, and setting faulty locations aside."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cumulus.plans import publish as P
from cumulus.plans import queries as Q
from cumulus.plans.quarantine import location_faults, with_reasons
from cumulus.sources.tables import RefreshInputs

RUN = dt.datetime(2021, 6, 25, 6, 30)


def attempts(spark, out):
    rows = P.versions(spark, out).select("attempt", "first_published").distinct().orderBy("first_published")
    return [r["attempt"] for r in rows.collect()]


def test_roll_back_and_clean_up(spark, scratch, monkeypatch):
    for n in range(1, 5):
        P.publish(spark, {"fact": spark.range(n), "snapshot": spark.range(n)}, scratch, RUN + dt.timedelta(days=n))
    made = attempts(spark, scratch)
    P.make_current(spark, scratch, made[1])
    reader = P.read_published(spark, scratch, "fact")
    assert P.keep_newest(spark, scratch, 2) == []
    # The current version stays, though two newer ones do, too.
    assert attempts(spark, scratch) == made[1:]
    assert reader.count() == P.read_published(spark, scratch, "snapshot").count() == 2
    assert {r.attempt for r in P.versions(spark, scratch).where("is_current").collect()} == {made[1]}
    P.make_current(spark, scratch, made[3])
    # Versions of earlier runs are only named.
    monkeypatch.setattr(P, "_written_here", set())
    assert P.keep_newest(spark, scratch, 2) == [f"{scratch}/attempt={made[1]}"]
    assert os.path.isdir(f"{scratch}/attempt={made[1]}")
    for call in (lambda: P.keep_newest(spark, scratch, 1), lambda: P.make_current(spark, scratch, made[0])):
        with pytest.raises(ValueError):
            call()


def test_faulty_locations_are_set_aside(spark, sf0001, scratch, monkeypatch):
    full = RefreshInputs.from_folder(spark, sf0001)
    sound = Q.refresh_with_quarantine(spark, sf0001).toPandas()
    assert sound.published.all()
    lacking, repeated, unknown = (sound.sort_values("fact_rows").iloc[-k].country_region for k in (1, 8, 12))
    lookup = full.lookup.where(F.col("Country_Region") != unknown)
    lookup = lookup.unionByName(lookup.where(F.col("Country_Region") == repeated).withColumn("UID", F.col("UID") + 10**9))
    broken = RefreshInputs(full.confirmed, full.recovered.where(F.col("country_region") != lacking), full.deaths, lookup,
                           full.country_groups, full.display_names, full.test_reports)
    monkeypatch.setattr(RefreshInputs, "from_folder", staticmethod(lambda *_: broken))
    got = Q.refresh_with_quarantine(spark, sf0001, scratch).toPandas()
    faulty = got.country_region.isin([lacking, repeated, unknown])
    assert (got.published == ~faulty).all() and (got.fact_rows[faulty] == 0).all()
    key = ["country_region", "province_state", "fact_rows"]
    kept = sound[~sound.country_region.isin([lacking, repeated, unknown])]
    assert sorted(map(tuple, got[~faulty][key].values)) == sorted(map(tuple, kept[key].values))
    aside = P.read_published(spark, scratch, "set_aside").collect()
    assert len(aside) == faulty.sum() and all(r.reasons for r in aside)


def test_faults_of_odd_inputs(spark, odd):
    faults = location_faults(RefreshInputs.from_folder(spark, odd), ())
    assert faults.count() == faults.select("country_region", "province_state").distinct().count() > 0
    assert with_reasons(faults).where("reasons = ''").isEmpty()
