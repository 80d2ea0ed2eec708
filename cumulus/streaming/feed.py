"""Streaming jobs over the national testing feed.

The feed is read as a file stream with a declared schema, in any order and
batching.  Spark keeps each key's running sums in its state store, so a
micro-batch reads and writes only the keys it touches.  It appends their new
values to a table (see :mod:`cumulus.streaming.keyed_table`).  Late rows
update their key like any others; the state has a row per key for good, which
codes and days bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.sources.schemas import TEST_REPORTS_SCHEMA
from cumulus.streaming.keyed_table import append_batch, read_table


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of rows from parquet files under ``source``."""
    reader = spark.readStream.schema(TEST_REPORTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_tests(feed: DataFrame) -> DataFrame:
    """Per iso_code: latest date with tests above 0, greatest total that day, rows with tests."""
    rows = feed.where(F.col("iso_code").isNotNull() & (F.col("total_tests") > 0))
    latest = F.max(F.struct(F.to_date("date", "yyyy-MM-dd").alias("day"), "total_tests"))
    return rows.groupBy("iso_code").agg(latest.alias("latest"), F.count("*").alias("reports")).select(
        "iso_code", F.col("latest.day").alias("last_report_date"), "latest.total_tests", "reports")


def tests_by_day(feed: DataFrame) -> DataFrame:
    """Per iso_code and date: the sum of total_tests, null as 0, and the number of rows."""
    return feed.where(F.col("iso_code").isNotNull()).groupBy("iso_code", F.to_date("date", "yyyy-MM-dd").alias("date")).agg(
        F.sum(F.coalesce("total_tests", F.lit(0.0))).alias("tested_reported"), F.count("*").alias("reports"))


def start_stream(sums: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to append the changed rows of a streaming aggregation to ``table``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``,
    for example ``{"processingTime": "10 minutes"}`` for a running service;
    the default processes what is available and stops.
    """
    return (sums.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, table))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def latest_tests_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each code's latest reported cumulative test count; returns the table."""
    start_stream(latest_tests(feed_stream(spark, source, max_files_per_trigger)),
                 f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
    return read_table(spark, f"{out_dir}/table", "iso_code")


def upsert_stream(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed merged into a table keyed by (iso_code, date); returns the table."""
    start_stream(tests_by_day(feed_stream(spark, source, max_files_per_trigger)),
                 f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
    return read_table(spark, f"{out_dir}/table", "iso_code", "date")
