"""Publishing, restarts and streaming."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cumulus.operators.quality import ValidationError
from cumulus.plans import queries as Q
from cumulus.plans.build import DashboardBuild
from cumulus.plans.publish import current_attempt, export_tsv, publish, read_published, read_tsv
from cumulus.sources.tables import RefreshInputs
from cumulus.streaming.feed import latest_tests_stream, upsert_stream
from cumulus.streaming.keyed_table import append_batch, read_table

from compare import rows_of

RUN = dt.datetime(2021, 6, 25, 6, 30)


def test_refresh_publishes_together_and_reruns_the_same(spark, sf0001, scratch):
    out = os.path.join(scratch, "published")
    first = Q.refresh_dashboard_outputs(spark, sf0001, out, RUN).orderBy("table_name").collect()
    assert [r.table_name for r in first] == ["dimension", "fact", "snapshot"]
    assert all(r.refreshed_at == "25/06/2021 06:30:00" for r in first)
    fact1 = rows_of(read_published(spark, out, "fact").toPandas(), ["lu_id", "date", "tested"])
    again = Q.refresh_dashboard_outputs(spark, sf0001, out, RUN).orderBy("table_name").collect()
    assert first == again
    fact2 = rows_of(read_published(spark, out, "fact").toPandas(), ["lu_id", "date", "tested"])
    assert fact1 == fact2
    assert first[1].row_count == len(fact1)


def test_failed_validation_keeps_previous_outputs(spark, sf0001, scratch, monkeypatch):
    out = os.path.join(scratch, "published")
    Q.refresh_dashboard_outputs(spark, sf0001, out, RUN)
    before = current_attempt(spark, out)

    original = RefreshInputs.from_folder

    def broken(spark_, folder):
        i = original(spark_, folder)
        return RefreshInputs(i.confirmed, i.recovered.limit(0), i.deaths, i.lookup,
                             i.country_groups, i.display_names, i.test_reports)

    monkeypatch.setattr(RefreshInputs, "from_folder", staticmethod(broken))
    with pytest.raises(ValidationError):
        Q.refresh_dashboard_outputs(spark, sf0001, out, RUN + dt.timedelta(days=1))
    assert current_attempt(spark, out) == before
    assert sum(name.startswith("attempt=") for name in os.listdir(out)) == 1


@pytest.mark.parametrize("stopped_at", ["dimension", "fact", "snapshot"])
def test_stopped_rerun_keeps_published_tables(spark, scratch, stopped_at):
    out, names = os.path.join(scratch, "published"), ("dimension", "fact", "snapshot")
    tables = {n: spark.range(5).withColumn("name", F.lit(n)) for n in names}
    first = publish(spark, tables, out, RUN).orderBy("table_name").collect()
    # The task that writes this table fails, as a stop in the middle would.
    broken = spark.range(5).withColumn("name", F.when(F.col("id") > 3, F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, tables | {stopped_at: broken}, out, RUN)
    for name in names:
        assert [r.name for r in read_published(spark, out, name).collect()] == [name] * 5
    assert publish(spark, tables, out, RUN).orderBy("table_name").collect() == first
    earlier = {n: spark.range(2) for n in names}
    publish(spark, earlier, out, RUN - dt.timedelta(days=9))
    assert read_published(spark, out, "fact").count() == 2  # published last, though its run time is earlier


def test_repeated_batch_counts_once(spark, scratch):
    table = os.path.join(scratch, "keyed")
    append_batch(spark.range(3).withColumn("n", F.lit(1)), 0, table)
    for _ in range(2):  # the second time as after a stop
        append_batch(spark.range(2, 5).withColumn("n", F.lit(2)), 1, table)
    assert sorted(map(tuple, read_table(spark, table, "id").collect())) == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2)]


def test_extract_keeps_special_characters(spark, scratch):
    # Made-up values with every character that the format itself uses.
    values = ["a\nb", "a\tb", 'say "x"', "back\\slash", '\\"', " blank ", "\r\n", "é"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, name string")
    counts = export_tsv(spark, {"odd": df}, scratch).collect()
    assert [tuple(r) for r in counts] == [("odd", len(values))]
    assert [r.name for r in read_tsv(spark, os.path.join(scratch, "odd"), df.schema).orderBy("id").collect()] == values


def test_tsv_extracts_round_trip(spark, sf0001, scratch):
    out = os.path.join(scratch, "extracts")
    counts = {r.table_name: r.row_count for r in Q.publish_tsv_extracts(spark, sf0001, out).collect()}
    b = DashboardBuild(RefreshInputs.from_folder(spark, sf0001))
    dim = b.dimension
    back = read_tsv(spark, os.path.join(out, "dimension"), dim.schema)
    # '' reads back as NULL; refill it where the built table has it.
    refilled = back.fillna("", subset=["province_state", "country_group"])
    assert counts["dimension"] == dim.count()
    assert rows_of(refilled.toPandas(), dim.columns) == rows_of(dim.toPandas(), dim.columns)
    with open(next(os.path.join(out, "fact", f) for f in sorted(os.listdir(os.path.join(out, "fact")))
                   if f.endswith(".csv"))) as fh:
        header = fh.readline().rstrip("\n").split("\t")
        first = fh.readline()
    assert header[:4] == ["lu_id", "country_region", "province_state", "date"]
    assert "E" not in first.split("\t")[4]


def _split_feed(folder, target, parts):
    table = pq.read_table(os.path.join(folder, "test_reports.parquet"))
    # Late rows: write the files in reverse date order.
    df = table.to_pandas().sort_values("date", ascending=False)
    os.makedirs(target, exist_ok=True)
    size = -(-len(df) // parts)
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False),
                       os.path.join(target, f"part-{i:03d}.parquet"))


def test_stream_upsert_survives_restart(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    _split_feed(sf0001, src, 6)
    out = os.path.join(scratch, "upsert")
    # First run sees only half the files, as if it stopped midway.
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = sorted(os.listdir(src))
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    upsert_stream(spark, staged, out, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    got = upsert_stream(spark, staged, out, max_files_per_trigger=1)
    feed = RefreshInputs.from_folder(spark, sf0001).test_reports
    want = (feed.where(F.col("iso_code").isNotNull())
            .groupBy("iso_code", F.to_date("date").alias("date"))
            .agg(F.sum(F.coalesce("total_tests", F.lit(0.0))).alias("tested_reported"),
                 F.count(F.lit(1)).alias("reports")))
    # Batches after the first wrote only the keys that their files hold.
    written = spark.read.parquet(os.path.join(out, "table")).groupBy("batch").count().collect()
    assert len(written) == 6 and sum(r["count"] for r in written) < 2 * got.count()
    cols = ["iso_code", "date", "tested_reported", "reports"]
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


def test_stream_latest_tests_counts_late_rows(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    _split_feed(sf0001, src, 4)
    got = latest_tests_stream(spark, src, os.path.join(scratch, "latest"), max_files_per_trigger=1)
    feed = RefreshInputs.from_folder(spark, sf0001).test_reports \
        .where(F.col("iso_code").isNotNull() & (F.col("total_tests") > 0)) \
        .withColumn("d", F.to_date("date"))
    last = feed.groupBy("iso_code").agg(F.max("d").alias("last_report_date"),
                                        F.count(F.lit(1)).alias("reports"))
    top = feed.join(last, "iso_code").where(F.col("d") == F.col("last_report_date")) \
        .groupBy("iso_code").agg(F.max("total_tests").alias("total_tests"))
    want = last.join(top, "iso_code").select("iso_code", "last_report_date", "total_tests", "reports")
    cols = ["iso_code", "last_report_date", "total_tests", "reports"]
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)
