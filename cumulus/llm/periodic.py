"""Runs of words that repeat with a period, such as a phrase said ten times over.

A *run* is a stretch of words that repeats its first ``period`` words at least
four times in all and can't be made longer.  Periods are sought in ranges that double.
In each range every word is named by the hash of the words from it on, as many as
the longest period, and the smallest hash of every window is picked.  Within a
run these minima repeat at a distance of exactly its period, so
neighbouring picks with equal hashes give candidates, which are then extended
as far as their words agree.  Short periods are compared word by word instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P

#: A run has so many words and repetitions at least.  With fewer than four, windows could miss its period.
MIN_WORDS, MIN_TIMES = 6, 4
#: Periods up to this one are compared directly; a power of two.
SHORT = 8
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end begin and end."""
    space = np.isin(data, [0x20, *range(0x09, 0x0E)])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    border[1:-1] |= space[1:] != space[:-1]
    edges = np.flatnonzero(border)
    word = ~space[edges[:-1]]
    return edges[:-1][word], edges[1:][word]


def _agreeing(sums: np.ndarray, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many entries from ``a`` and ``b`` on (or before them) are the same, for a < b."""
    room = a if back else len(sums) - 1 - b
    found = np.zeros(len(a), np.int64)
    for bit in reversed(range(len(sums).bit_length())):
        more = np.flatnonzero(found + (1 << bit) <= room)
        near, far = found[more], found[more] + (1 << bit)
        ends = [(x[more] - far, x[more] - near) if back else (x[more] + near, x[more] + far) for x in (a, b)]
        found[more] += (P.span_hashes(sums, *ends[0]) == P.span_hashes(sums, *ends[1])) * (1 << bit)
    return found


def _short_runs(line: np.ndarray, period: int) -> np.ndarray:
    same = np.concatenate([[False], line[period:] == line[:-period], [False]])
    start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    return np.stack([start, end - start + period, np.full(len(start), period)])


def _long_runs(line: np.ndarray, longest: int) -> np.ndarray:
    """Runs with a period from over half of ``longest``, a power of two, up to it."""
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(line * P.powers(len(line))[0][: len(line)], out=sums[1:])
    at = np.arange(len(line) - longest + 1)
    # The lowest bits hold the place, so that the first of equal hashes is the smallest.
    bits = np.uint64(len(line).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    smallest = P.span_hashes(sums, at, at + longest) & ~low | at.astype(np.uint64)
    width = 1
    while width < longest // 2:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    picked = np.sort(smallest[P.runs(smallest)[:-1]])
    place, name = (picked & low).astype(np.int64), picked >> bits
    period = np.diff(place)
    pairs = np.flatnonzero((name[1:] == name[:-1]) & (period > longest // 2) & (period <= longest))
    a, b, period = place[pairs], place[pairs + 1], period[pairs]
    before = _agreeing(sums, a, b, back=True)
    return np.stack([a - before, before + _agreeing(sums, a, b) + period, period])


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs in texts of ``sizes`` words, given as hashes laid end to end: text, start, length and period."""
    # A number of its own after each text keeps runs from crossing over.
    text = P.owners(sizes + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    line = P.mix(np.arange(1, len(text) + 1, dtype=np.uint64))
    line[np.arange(len(words)) + P.owners(sizes)] = words
    found = [_short_runs(line, p) for p in range(1, min(SHORT, len(line) - 1) + 1)]
    at, longest = np.arange(len(line)), 2 * SHORT
    while True:
        enough = sizes[text[at]] >= MIN_TIMES * (longest // 2 + 1)
        line, at = line[enough], at[enough]
        if not len(line):
            break
        start, length, period = _long_runs(line, longest)
        found.append(np.stack([at[start], length, period]))
        longest *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    keep = length >= np.maximum(MIN_WORDS, MIN_TIMES * period)
    start, length, period = start[keep], length[keep], period[keep]
    # The same stretch also repeats with multiples of its period.
    order = np.lexsort([period, length, start])
    order = order[P.runs(start[order], length[order])[:-1]]
    order = order[np.lexsort([period[order], start[order]])]
    own = text[start[order]]
    return own, start[order] - first[own], length[order], period[order]


def _collapsed(texts: pa.Array) -> pa.Array:
    parts = []
    for _, data, offsets in P.text_chunks(texts):
        begins, ends = _spans(data, offsets)
        first = np.searchsorted(begins, offsets)
        text, start, length, period = find_runs(P.span_hashes(P.prefix_sums(data), begins, ends), np.diff(first))
        repeated = np.zeros(len(begins) + 1, np.int64)
        np.add.at(repeated, first[text] + start + period, 1)
        np.add.at(repeated, first[text] + start + length, -1)
        kept = np.flatnonzero(np.cumsum(repeated)[:-1] == 0)
        sizes = ends[kept] - begins[kept] + 1
        closed = np.append(data, np.uint8(0x20))[P.ranges(begins[kept], sizes)]
        last = np.cumsum(sizes)
        closed[last - 1] = 0x20
        # Texts end before the space after their last word.
        border = np.append(0, last)[np.searchsorted(kept, first)]
        joined = closed.tobytes()
        struct = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()), struct)
        whole = pa.array([joined[a : max(a, b - 1)] for a, b in zip(border[:-1], border[1:])], pa.binary()).cast(pa.string())
        parts.append(pa.StructArray.from_arrays([runs, whole], ["runs", "collapsed"]))
    kind = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])
    return pa.concat_arrays([x.cast(kind) for x in parts]) if parts else pa.array([], kind)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` has the text's words with single spaces between them, without
    the words that follow the first period of a run that holds them.  Words are separated
    by ASCII white space and compared exactly.  A null or empty text has no
    runs and collapses to an empty one.  Columns of ``docs`` with these names are replaced.
    """
    collapsed = F.arrow_udf(_collapsed, f"runs array<{RUN}>, collapsed string")
    found = docs.select(F.struct("*").alias("row"), collapsed(F.col(text_col).cast("string")).alias("found"))
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("runs", "collapsed")], "found.runs", "found.collapsed")


def longest_run(runs: Column) -> Column:
    """The run with the most repetitions, by exact ratio; the first, then the shortest period, of equals."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def digests(found: DataFrame, *ids: str) -> DataFrame:
    """Number of runs, the one with the most repetitions, and hashes of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", longest_run(F.col("runs"))).select(
        *ids, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
