"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P

#: N-grams of 1 to ``ORDER`` characters are hashed to so many features.
ORDER, FEATURES = 3, 1 << 16
#: Rows that training uses at most, about; with more, a share is chosen by a hash of the text.
TRAINING_ROWS = 200_000
UNDETERMINED = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature of every n-gram, where each text's begin) for each n; n-grams don't cross texts."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    # Lower case for A-Z and the capitals with accents from U+00C0 on.
    capital = (chars - 65 < 26) | ((chars - 192 < 31) & (chars != 215))
    chars = chars + capital * np.uint32(32)
    hashed = np.zeros(len(chars), np.uint32)
    for n in range(ORDER):
        hashed = hashed[: len(chars) - n] + chars[n:] * _FACTORS[n] if len(chars) > n else hashed[:0]
        found = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        ends = np.maximum(before[1:] - n, before[:-1])
        inside = np.ones(len(found) + 1, bool)
        if n:  # drop what reaches into the next text
            over = P.ranges(ends, before[1:] - ends)
            inside[over[over < len(found)]] = False
        length = ends - before[:-1]
        yield found[inside[:-1]], np.concatenate([[0], np.cumsum(length)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for row, data, offsets in P.text_chunks(batch.column(0)):
            own = languages[row : row + len(offsets) - 1]
            for found, at in features(data, offsets):
                for language in set(own):
                    mine = np.flatnonzero(own == language)
                    counts = np.bincount(found[P.ranges(at[mine], at[mine + 1] - at[mine])], minlength=FEATURES)
                    total[language] = total.get(language, 0) + counts
    yield pa.RecordBatch.from_pydict({"lang": pa.array(total, pa.string()), "counts": pa.array([x.astype(np.int64).tobytes() for x in total.values()], pa.binary())})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[language] = total.get(language, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(total, pa.string()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log-probability of each feature (row) in each language (column).

    Rows without a text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, TRAINING_ROWS / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    schema = "lang string, counts binary"
    summed = rows.mapInArrow(_counts, schema).repartition("lang").mapInArrow(_summed, schema).orderBy("lang").collect()
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in summed]).reshape(len(summed), FEATURES).T + 0.5
    return [r.lang for r in summed], np.log(counts / counts.sum(0, keepdims=True)).astype(np.float32)


def _scored(languages: list[str], shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            predicted, scores = [], []
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for row, data, offsets in P.text_chunks(batch.column(1)):
                total = np.zeros((len(offsets) - 1, len(languages)))
                for found, at in features(data, offsets):
                    some = at[1:] > at[:-1]
                    if some.any():
                        total[some] += np.add.reduceat(table[found], at[:-1][some], axis=0, dtype=np.float64)
                best = total.argmax(1)
                sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                known = lettered[row : row + len(best)].astype(bool)
                predicted += [languages[k] if x else UNDETERMINED for k, x in zip(best, known)]
                scores.append(np.where(known, sure, 0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predicted, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             ["row", "lang_pred", "score"])

    return score


def identify_language(docs: DataFrame, training: Column, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row of ``docs``.

    Learns from the rows where ``training`` is true.  A text that is null or has
    no letter, or any text when nothing was learnt, is ``und`` with score 0.
    Languages that tie go by name.  Columns of the new names are replaced.
    """
    languages, table = train(docs.where(training), text_col, lang_col)
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    if not languages:
        languages, table = [UNDETERMINED], np.zeros((FEATURES, 1), np.float32)
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[c for c in rest if c != text_col]).alias("row"), F.col(text_col).alias("text"), lettered.alias("lettered"))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    schema = rows.select("row", "text").schema.add("lang_pred", "string").add("score", "double")
    scored = rows.mapInArrow(_with_text(_scored(languages, shared)), schema)
    return scored.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in rest), "lang_pred", "score")


def _with_text(score: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in score(iter([batch])):
                yield pa.RecordBatch.from_arrays([found.column(0), batch.column(1), found.column(1), found.column(2)],
                                                 ["row", "text", "lang_pred", "score"])

    return run
