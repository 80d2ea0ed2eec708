"""Publishing: tab-separated extracts, the refresh manifest, versioned outputs.

Every refresh writes its tables to a new folder of its own, then adds a
manifest that names the folder::

    <out>/attempt=<id>/<table>/   parquet, never written again
    <out>/manifests/              parquet, one row per table and refresh

The manifest published last decides what is current, so all tables are
replaced together: a refresh that stops before its manifest, also one that
repeats an earlier run, leaves the published tables as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cumulus.session import path_exists, remove_folder

#: Attempts that this process wrote; it removes no others.
_written_here: set[str] = set()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, in one job."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stamp(run_ts: dt.datetime) -> str:
    """The time of a run as dd/MM/yyyy HH:mm:ss."""
    return run_ts.strftime("%d/%m/%Y %H:%M:%S")


def manifest(tables: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """One row per output: its name, its rows and the time of the run."""
    return row_counts(tables).select("table_name", "row_count",
                                     F.lit(stamp(run_ts)).alias("refreshed_at"))


def write_history(df: DataFrame, path: str, totals: Sequence[str] | None = None, **how) -> None:
    """Write a table as parquet with running totals as differences from row to row, which take about half the space.

    ``totals`` names these columns; by default they are the counts of a fact, but no rates, which take less space as a list of distinct values.
    """
    if totals is None:
        totals = [c for c, kind in df.dtypes if kind == "bigint" and c.endswith(("confirmed", "recovered", "deaths", "active"))]
    # Small row groups, as a task may write many files side by side.
    df.write.options(**{"compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": 16 << 20},
                     **{f"parquet.enable.dictionary#{c}": "false" for c in totals}).parquet(path, **how)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 tab-separated parts with a header, replacing it.

    Strings are written untrimmed; '' and NULL both become an empty field.
    Fields with tabs, quotes or line breaks are quoted, with quotes doubled.
    """
    (df.write.mode("overwrite")
     .option("sep", "\t").option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", "").option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_tsv` with the table's schema."""
    return (spark.read.schema(schema).option("sep", "\t").option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
            .option("escape", '"').option("multiLine", True)
            .csv(path))


def export_tsv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` and count the data rows written."""
    counts = []
    for name, df in tables.items():
        written = Observation()
        write_tsv(df.observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, written.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _record(rows: DataFrame, out: str, attempt: str) -> DataFrame:
    """Add the manifest rows of an attempt, which makes it current, and read them back."""
    # One file, so that readers see all of its rows or none.
    rows.withColumns({"attempt": F.lit(attempt), "published_at": F.lit(dt.datetime.now(dt.timezone.utc))}).coalesce(
        1).write.mode("append").parquet(f"{out}/manifests")
    return rows.sparkSession.read.parquet(f"{out}/manifests").where(F.col("attempt") == attempt).select(rows.columns)


def publish_extracts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Write text extracts to a new folder, then the manifest that lists them.

    A row per table: its folder, its data rows and the time of the run.
    Readers that follow the last manifest get all folders of one run.
    """
    out, attempt = out_dir.rstrip("/"), uuid.uuid4().hex
    folder = f"{out}/attempt={attempt}"
    rows = export_tsv(spark, tables, folder).select(
        "table_name", F.concat(F.lit(f"{folder}/"), "table_name").alias("folder"), "row_count",
        F.lit(stamp(run_ts)).alias("refreshed_at"))
    return _record(rows, out, attempt)


def publish(spark: SparkSession, tables: dict, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Write the tables of one refresh, then its manifest; returns the manifest.

    ``tables`` maps names to DataFrames, or to functions that build the
    DataFrame from the tables written before it (so the snapshot can be cut
    from the written fact instead of recomputing it).  Each table is read
    back from its folder before the manifest counts it, so the manifest
    describes exactly the published rows.
    """
    out, attempt = out_dir.rstrip("/"), uuid.uuid4().hex
    _written_here.add(attempt)
    written: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if callable(df):
            df = df(written)
        write_history(df, f"{out}/attempt={attempt}/{name}")
        written[name] = spark.read.parquet(f"{out}/attempt={attempt}/{name}")
    return _record(manifest(written, run_ts), out, attempt)


def current_attempt(spark: SparkSession, out_dir: str) -> str | None:
    """The attempt published last, or None where nothing was published."""
    manifests = f"{out_dir.rstrip('/')}/manifests"
    if not path_exists(spark, manifests):
        return None
    row = spark.read.parquet(manifests).agg(F.max_by("attempt", F.struct("published_at", "attempt")).alias("attempt")).first()
    return row["attempt"]


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current published version of table ``name``."""
    attempt = current_attempt(spark, out_dir)
    if attempt is None:
        raise FileNotFoundError(f"nothing published below {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/attempt={attempt}/{name}")


def versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published versions that are still there, one row per table: manifest rows, ``attempt``, ``first_published`` and ``is_current``."""
    out, current = out_dir.rstrip("/"), current_attempt(spark, out_dir)
    rows = spark.read.parquet(f"{out}/manifests")
    there = [r["attempt"] for r in rows.select("attempt").distinct().collect() if path_exists(spark, f"{out}/attempt={r['attempt']}")]
    return rows.where(F.col("attempt").isin(there)).groupBy("attempt", "table_name", "row_count", "refreshed_at").agg(
        F.min("published_at").alias("first_published")).withColumn("is_current", F.col("attempt") == current)


def make_current(spark: SparkSession, out_dir: str, attempt: str) -> None:
    """Put readers back on an earlier version, with all its tables at once."""
    rows = versions(spark, out_dir).where(F.col("attempt") == attempt)
    if rows.isEmpty():
        raise ValueError(f"no version {attempt} below {out_dir}")
    _record(rows.select("table_name", "row_count", "refreshed_at"), out_dir.rstrip("/"), attempt)


def keep_newest(spark: SparkSession, out_dir: str, keep: int = 2) -> list[str]:
    """Remove all versions but the ``keep`` newest and the current one.

    Only folders that this process wrote are removed; those of earlier runs are
    returned for their owner to remove.
    """
    if keep < 2:
        raise ValueError("keep at least two versions, or there is none to return to")
    found = versions(spark, out_dir).select("attempt", "first_published", "is_current").distinct().orderBy(F.col("first_published").desc()).collect()
    old = [r["attempt"] for r in found[keep:] if not r["is_current"]]
    for attempt in old:
        if attempt in _written_here:
            remove_folder(spark, f"{out_dir.rstrip('/')}/attempt={attempt}")
    return [f"{out_dir.rstrip('/')}/attempt={a}" for a in old if a not in _written_here]
