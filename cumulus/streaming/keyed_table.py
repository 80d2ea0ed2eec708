"""A keyed table that streaming micro-batches append to, surviving restarts.

Each micro-batch appends the full new values of the keys it touched, with its
number.  The last batch of a key has its current values.  After a restart
Structured Streaming repeats the last unfinished batch under the same number
and from the same state, so rows appended twice are the same and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the new values of a batch's keys."""
    batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)


def read_table(spark: SparkSession, table: str, *keys: str) -> DataFrame:
    """The current values of every key."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("current")).select(*keys, "current.*")
