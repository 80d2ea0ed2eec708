"""Numpy helpers for operators that work on many small numbers per document.

Tasks hash words and windows of whole texts with array operations.  What they
find is exchanged as *packed rows*: one row per task and hash bucket, with
binary columns that hold thousands of numbers.  Spark shuffles and retries
these rows like any others.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are hashed in runs of about so many bytes, which bounds a task's arrays.
CHUNK_BYTES = 1 << 20
#: A task sends its packed rows on after so many entries.
FLUSH_ENTRIES = 800_000

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``start`` to before ``end``."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, UTF-8 bytes, offsets of each text); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    release_memory()


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (lower-cased A-Z, split at white space) and the number of words of each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    per_text = np.diff(np.searchsorted(begins, offsets))
    return span_hashes(prefix_sums(data, lower=True), begins, ends), per_text


def owners(lengths: np.ndarray) -> np.ndarray:
    """For groups laid end to end, the group number of every entry."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, laid end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in sorted arrays, with the total length at the end."""
    n = len(sorted_keys[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n - 1, bool)
    for key in sorted_keys:
        new |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [n]])


def pack(bucket: np.ndarray, *columns: np.ndarray | None) -> pa.RecordBatch:
    """One row per bucket with each column's entries as bytes.

    The first bytes of all entries come first, then the second ones and so
    on, so that the leading zeros of small numbers compress to nothing.
    A column that a kind of row does not need is None.
    """
    # Numpy sorts 16-bit numbers in linear time.
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    at = runs(bucket[order])
    fields = {"bucket": pa.array(bucket[order][at[:-1]].astype(np.int32))}
    for k, column in enumerate(columns):
        if column is None:
            fields[f"c{k}"] = pa.array([b""] * (len(at) - 1), pa.binary())
            continue
        column = column[order]
        fields[f"c{k}"] = pa.array([column[a:b].view(np.uint8).reshape(b - a, -1).tobytes("F") for a, b in zip(at[:-1], at[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(fields)


def packed_schema(columns: int) -> str:
    return "bucket int, " + ", ".join(f"c{k} binary" for k in range(columns))


def buckets(df: DataFrame) -> int:
    """Hash buckets for packed rows: some for every shuffle partition, so that they spread evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exchanged(packed: DataFrame) -> DataFrame:
    """Bring each bucket's packed rows together, one bucket after the other."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def unpack(batches: Iterator[pa.RecordBatch], *kinds: type) -> Iterator[tuple]:
    """(bucket, column arrays) for every bucket of a partition made by ``exchanged``."""
    bucket, parts = None, []
    for batch in batches:
        for k, own in enumerate(batch.column(0).to_pylist()):
            if own != bucket and parts:
                yield bucket, *_joined(parts, kinds)
                parts = []
                release_memory()
            bucket = own
            parts.append([column[k].as_buffer() for column in batch.columns[1:]])
    if parts:
        yield bucket, *_joined(parts, kinds)
        parts = []
    release_memory()


def _joined(parts: list[list[pa.Buffer]], kinds: tuple) -> list[np.ndarray]:
    def entries(data: pa.Buffer, kind: type) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()

    return [np.concatenate([entries(p[k], kind) for p in parts]) for k, kind in enumerate(kinds)]


def release_memory() -> None:
    """Give freed arrays back to the system; workers that wait for a task would keep them."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of each pair of entries; a class is named by its smallest entry."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label
