"""The command line runs named jobs and the refresh."""

import os

from cumulus.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "build_daily_fact" in names and "refresh_dashboard_outputs" in names
    assert len(names) >= 59


def test_job_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "growth")
    assert main(["job", "latest_growth_world", "--inputs", sf0001, "--write", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_refresh_prints_manifest(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "published")
    assert main(["refresh", "--inputs", sf0001, "--out", out, "--run-ts", "2021-06-25 06:30:00"]) == 0
    assert "25/06/2021 06:30:00" in capsys.readouterr().out
