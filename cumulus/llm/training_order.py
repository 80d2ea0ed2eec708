"""Token ids written to disk in training order.

Token sequences are numbered, and a keyed Feistel permutation gives each number
a *slot*: a shuffled order that needs no sort key to be stored and can be
inverted.  Each shard holds a range of slots as records of a fixed size, so a
reader finds any slot by arithmetic and can resume there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import packed as P
from cumulus.llm.token_ids import documents_with_end, encoder, read_ranks

LENGTH, SHARD_RECORDS = 2048, 4096
ROUNDS = 4
#: Ids are little-endian unsigned 16-bit numbers; a line break ends each record.
KIND = np.dtype("<u2")


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Place of each of the numbers 0 to total - 1 in the order that ``key`` gives.

    The network permutes the next power of four; numbers that leave the range
    go through it again until they are back.
    """
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    placed, out = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while out.any():
        left, right = placed[out] >> half, placed[out] & mask
        for turn in range(ROUNDS):
            seed = np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (P.mix(right + seed) & mask)
        placed[out] = left << half | right
        out = placed >= total
    return placed.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int) -> Iterator[np.ndarray]:
    """A task's documents end to end, cut into records; the last one is filled up with the end token."""
    rest, end = np.zeros(0, KIND), encoder(ranks).end
    if end > np.iinfo(KIND).max:
        raise ValueError(f"ids up to {end} don't fit in 16 bits")
    for batch in batches:
        for _, ids, _ in documents_with_end(batch.column(0), ranks, end):
            rest = np.concatenate([rest, ids.astype(KIND)])
            whole = len(rest) // length * length
            yield rest[:whole].reshape(-1, length)
            rest = rest[whole:]
    if len(rest):
        yield np.append(rest, np.full(length - len(rest), end, KIND)).reshape(1, length)


def _counted(ranks: bytes, length: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(len(x) for x in _sequences(batches, ranks, length))
        yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "n": [n]})

    return count


def _placed(ranks: bytes, length: int, numbers: dict[int, range], total: int, key: int) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbers.get(TaskContext.get().partitionId(), range(0))
        number = own.start
        for found in _sequences(batches, ranks, length):
            slot = slots(np.arange(number, number + len(found)), total, key)
            number += len(found)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array([x.tobytes() for x in found], pa.binary())], ["slot", "record"])
        if number != own.stop:
            raise ValueError("a task holds other documents than when its records were numbered")

    return place


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Split files alike however many cores there are at the moment."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)


def write_training_order(docs: DataFrame, folder: str, ranks_path: str, key: int = 0, text_col: str = "text",
                         length: int = LENGTH) -> int:
    """Write the ids of all documents to ``folder``; returns the number of records.

    Each document's ids are followed by the vocabulary's end token.  ``docs`` must come from
    files: its tasks are read twice, first to number their records.  A task that then holds
    other documents fails, and nothing is written.  A null or empty text is an end token; an
    empty table writes no record.  The vocabulary must have at most 65,536 ids.
    """
    ranks, texts = read_ranks(ranks_path), docs.select(text_col)
    with _same_splits(docs.sparkSession):
        counts = sorted((r.task, r.n) for r in texts.mapInArrow(_counted(ranks, length), "task long, n long").collect())
        ends = np.cumsum([0, *(n for _, n in counts)]).tolist()
        numbers, total = {task: range(at, at + n) for (task, n), at in zip(counts, ends)}, ends[-1]
        placed = texts.mapInArrow(_placed(ranks, length, numbers, total, key), "slot long, record binary")
        shard = F.floor(F.col("slot") / SHARD_RECORDS)
        (placed.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "slot")
         .select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(folder))
    return total


def read_training_order(spark: SparkSession, folder: str, start: int = 0, length: int = LENGTH) -> DataFrame:
    """(slot, record) from slot ``start`` on; earlier shards are not opened."""
    stride = length * KIND.itemsize + 1
    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:  # an empty table has none
        return spark.createDataFrame([], "slot long, record binary")
    places = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)
    records = files.where(F.col("shard") >= start // SHARD_RECORDS).select("shard", "content", F.explode(places).alias("k"))
    slot = F.col("shard").cast("long") * SHARD_RECORDS + F.col("k")
    return records.select(slot.alias("slot"), F.substring("content", F.col("k") * stride + 1, F.lit(stride - 1)).alias("record")).where(F.col("slot") >= start)


def checksums(records: DataFrame) -> DataFrame:
    """Slot, number of ids and CRC-32 of every record."""
    return records.select("slot", (F.octet_length("record") / KIND.itemsize).cast("long").alias("n_ids"), F.crc32("record").alias("ids_crc32"))
