"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is a context with a restaurant of its own, where the words that
follow it are customers.  The first customer at each table is also a customer
of the parent restaurant that all contexts share, whose base is uniform over
the words of training and one more for all others.  Seating is sampled by Gibbs
sweeps: given the parent's word probabilities all contexts are seated in
parallel, then the parent is seated.  A text's score uses predictive
probabilities averaged over the last sweeps.

Words are known by their hashes.  Pair counts, each context's totals and the
parent's probabilities are tables, so no part of the vocabulary has to fit in
one place.  Draws depend on the word or pair and the sweep alone: a seating is
the same whenever and wherever it is computed, and need not be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cumulus.llm import packed as P
from cumulus.llm.components import cut
from cumulus.session import fresh_work_dir

DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS, AVERAGED = 5, 3
#: Added to every count in the unigram base.
SMOOTHING = 0.1
#: Most customers that arrive at once; keeps the binomial's first term in range.
ARRIVING = 500
_END = np.uint64(0x5E17E2CE)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of an end after each text, what precedes each, and the number per text."""
    word, n = P.words(data, offsets)
    word, n = np.insert(word, np.cumsum(n), _END), n + 1
    context = np.roll(word, 1)  # texts begin after an end
    return context, word, n


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a context and a word, with how often training texts have them."""
    held, n = [], 0

    def sent() -> pa.RecordBatch:
        context, word, learnt = (np.concatenate(x) for x in zip(*held))
        key = P.mix(context * _STEP + word)
        order = np.argsort(key)
        at = P.runs(key[order])[:-1]
        return pa.RecordBatch.from_pydict({"context": context[order[at]].view(np.int64), "word": word[order[at]].view(np.int64),
                                           "n": np.add.reduceat(learnt[order], at, dtype=np.int64)})

    for batch in batches:
        training = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in P.text_chunks(batch.column(0)):
            context, word, length = tokens(data, offsets)
            held.append((context, word, np.repeat(training[first : first + len(length)], length)))
            n += len(word)
            if n >= P.FLUSH_ENTRIES:
                yield sent()
                held, n = [], 0
    if held:
        yield sent()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct pairs with their number; the one with the end has the text's id and use."""
    for batch in batches:
        rows, training = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 3))
        for first, data, offsets in P.text_chunks(batch.column(0)):
            context, word, length = tokens(data, offsets)
            own = P.owners(length)
            _, at, n = np.unique(P.mix(P.mix(context * _STEP + word) + own.astype(np.uint64)), return_index=True, return_counts=True)
            order = np.argsort(at)  # entries of a text stay together, which compresses well
            at, n = at[order], n[order]
            text, inner = first + own[at], word[at] != _END
            ids = batch.column(2).take(pa.array(np.where(inner, 0, text), mask=inner))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[text]), ids, pa.array(training[text], mask=inner), pa.array(context[at].view(np.int64)),
                 pa.array(word[at].view(np.int64)), pa.array(n.astype(np.int32))], ["row", "id", "training", "context", "word", "n"])


def binomial(n: np.ndarray, chance: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """The binomial quantile at ``uniform``, for ``n`` up to ``ARRIVING``."""
    flipped = chance > 0.5
    p = np.where(flipped, 1 - chance, chance)
    found, term = np.zeros(len(n), np.int64), (1 - p) ** n
    left, odds = uniform - term, p / (1 - p)
    at = np.flatnonzero((left > 0) & (n > 0))
    while len(at):
        term[at] *= odds[at] * (n[at] - found[at]) / (found[at] + 1)
        found[at] += 1
        left[at] -= term[at]
        at = at[(left[at] > 0) & (found[at] < n[at])]
    return np.where(flipped, n - found, found)


def seat(customers: np.ndarray, opening: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Tables taken by each dish's customers, who arrive in turn.

    ``opening`` is the weight of a new table; seated customers weigh one each,
    less the discount per table.  Beyond 16 seated customers a sixteenth of
    their number arrives at once, up to ``ARRIVING``.  Equal seeds give equal draws.
    """
    tables, seated = np.minimum(customers, 1), 1
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        together = min(max(1, seated // 16), ARRIVING)
        weight = opening[waiting]
        chance = weight / (weight + seated - DISCOUNT * tables[waiting])
        uniform = P.mix(seed[waiting] + np.array([seated], np.uint64) * _STEP) / 2.0**64
        tables[waiting] += uniform < chance if together == 1 else binomial(np.minimum(together, customers[waiting] - seated), chance, uniform)
        seated += together
        waiting = waiting[customers[waiting] > seated]
    return tables


@F.arrow_udf(LongType())
def _seated(customers: pa.Array, opening: pa.Array, seed: pa.Array) -> pa.Array:
    return pa.array(seat(customers.to_numpy(), opening.to_numpy(), seed.to_numpy().view(np.uint64)))


def _opening(sweep: int) -> Column:
    """Weight of a new table for a pair, after a sweep."""
    return (STRENGTH + DISCOUNT * F.col(f"tables{sweep}")) * F.col(f"parent{sweep}")


def _tables(sweep: int) -> Column:
    """A pair's tables in a sweep, which follow from the state after the one before."""
    return _seated("n", _opening(sweep - 1), F.xxhash64("context", "word", F.lit(sweep))) if sweep else F.least("n", F.lit(1))


def _by_word(pairs: DataFrame, *amounts: str) -> DataFrame:
    """Sums of a pair's amounts for every word, as a context (``of_``) and as what follows (``in_``)."""
    sides = [F.struct(F.col(side).alias("word"), *(F.when(F.lit(side == own), F.col(x)).otherwise(0).alias(name + x)
                                                   for own, name in (("context", "of_"), ("word", "in_")) for x in amounts))
             for side in ("context", "word")]
    return pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(*(F.sum(name + x).alias(name + x) for name in ("of_", "in_") for x in amounts))


def _with_state(pairs: DataFrame, words: DataFrame, sweeps: range, *others: str) -> DataFrame:
    """Join the context's tables and the word's parent probabilities after some sweeps to each pair."""
    before = words.select(F.col("word").alias("context"), "customers", *(f"tables{s}" for s in sweeps))
    return pairs.join(before, "context").join(words.select("word", *others, *(f"parent{s}" for s in sweeps)), "word")


def pair_scores(pairs: DataFrame) -> tuple[DataFrame, int, int]:
    """Learn from pair counts (``context``, ``word``, ``n``) and score every pair, those with a count of 0 as well.

    Returns (context, word, ``seen``: the word's count, ``score``: log10 of its
    probability after the context), the number of tokens and of distinct words.
    """
    first = _by_word(pairs.withColumn("tables", _tables(0)), "n", "tables")
    words = cut(first.select("word", F.col("in_n").alias("seen"), F.col("of_n").alias("customers"),
                             F.col("of_tables").alias("least_tables"), F.col("in_tables").alias("least_dishes")))
    total, distinct = (x or 0 for x in words.agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first())
    own = distinct
    for sweep in range(SWEEPS):
        tables, dishes = F.col("least_tables"), F.col("least_dishes")
        if sweep:
            # A pair's first table is in the least numbers; a pair that occurs once has no other.
            repeated = _with_state(pairs.where("n > 1"), words, range(sweep - 1, sweep))
            more = _by_word(repeated.select("context", "word", (_tables(sweep) - 1).alias("more")), "more")
            words = words.join(more, "word", "left")
            tables, dishes = tables + F.coalesce("of_more", F.lit(0)), dishes + F.coalesce("in_more", F.lit(0))
        opening = F.lit((STRENGTH + DISCOUNT * own) / (distinct + 1))
        words = words.withColumn(f"tables{sweep}", tables).withColumn("dishes", dishes)
        words = cut(words.withColumn("own", _seated("dishes", opening, F.xxhash64("word", F.lit(sweep)))).drop("of_more", "in_more"))
        served, own = (x or 0 for x in words.agg(F.sum("dishes"), F.sum("own")).first())
        parent = (F.col("dishes") - DISCOUNT * F.col("own") + (STRENGTH + DISCOUNT * own) / (distinct + 1)) / (STRENGTH + served)
        kept = [f"{x}{s}" for s in range(max(0, SWEEPS - AVERAGED - 1), sweep) for x in ("tables", "parent")]
        words = words.select("word", "seen", "customers", "least_tables", "least_dishes", *kept, f"tables{sweep}", parent.alias(f"parent{sweep}"))
    last = range(SWEEPS - AVERAGED, SWEEPS)
    chances = [(F.col("n") - DISCOUNT * _tables(s) + _opening(s)) / (STRENGTH + F.col("customers")) for s in last]
    scored = _with_state(pairs, words, range(last[0] - 1, SWEEPS), "seen")
    return scored.select("context", "word", "seen", F.log10(reduce(add, chances) / AVERAGED).alias("score")), total, distinct


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the rows where ``training`` is true.

    Tokens are words (lower-cased A-Z, split at white space), then an end.
    Returns id, ``training``, ``n_tokens``, ``n_known`` (tokens that training
    has), ``train_tokens``, and log10 probabilities of the whole text:
    ``base_score`` of a smoothed unigram model and ``score`` of this model.  A
    null text is an empty one.  Rows without an id are scored like
    others.  Repeated rows are scored, and learnt from, each.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"),
                       F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"))
    found = rows.select("text", "training").mapInArrow(_pairs, "context long, word long, n long")
    counts = f"{fresh_work_dir(docs.sparkSession, 'word-pairs')}/counts"
    found.groupBy("context", "word").agg(F.sum("n").alias("n")).write.parquet(counts)
    scores, total, distinct = pair_scores(docs.sparkSession.read.schema("context long, word long, n long").parquet(counts))
    # One number for a pair keeps the exchange of all texts' pairs small.
    pair = F.xxhash64("context", "word").alias("pair")
    asked = rows.mapInArrow(_entries, "row long, id long, training boolean, context long, word long, n int").select("row", "id", "training", "n", pair)
    base = F.log10((F.col("seen") + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    return asked.join(scores.select(pair, "seen", "score"), "pair").groupBy("row").agg(
        F.max("id").alias(id_col), F.max("training").alias("training"), F.sum("n").alias("n_tokens"),
        F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("n") * base).alias("base_score"), F.sum(F.col("n") * F.col("score")).alias("score")).drop("row")
