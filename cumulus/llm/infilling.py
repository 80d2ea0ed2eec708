"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in three at unit borders; a unit is a run of the letters A-Z and
a-z or any other single character.  The parts are then written with their
marks: ``<P>`` before the prefix, ``<S>`` before the suffix and ``<M>`` before
the middle, which comes last.

Borders are found eight bytes at a time.  UTF-8 is viewed as 64-bit words, in
which arithmetic marks the last byte of every unit by its high bit.  Counting
marks per word gives a running total; a search in it finds the word with a
wanted unit, and the byte within the word follows from sums of its marks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P

WORD = np.dtype("<u8")
#: A one in every byte, and the high bit of every byte.
_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
MARKS = r"<[PSM]>"


def _letters(words: np.ndarray) -> np.ndarray:
    """Mark the bytes that are A-Z or a-z; no sum carries into the next byte."""
    lower = (words | np.uint64(0x20) * _ONES) & np.uint64(0x7F) * _ONES
    from_a, after_z = lower + np.uint64(0x80 - ord("a")) * _ONES, lower + np.uint64(0x7F - ord("z")) * _ONES
    return from_a & ~after_z & ~words & _HIGH


def _of_next_byte(marks: np.ndarray) -> np.ndarray:
    out = marks >> np.uint64(8)
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


class Marked:
    """Marked bytes of a long string, counted and found without looking at each."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count_before(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each position."""
        word = at >> 3
        earlier = (np.uint64(1) << (at & 7).astype(WORD) * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & earlier)

    def find(self, number: np.ndarray) -> np.ndarray:
        """Position of the marked byte with each number, from 0."""
        word = np.searchsorted(self.before, number, "right") - 1
        within = (number - self.before[word]).astype(WORD)
        # Each byte of the product has the number of marks up to it.
        sums = (self.marks[word] >> np.uint64(7)) * _ONES
        return word * 8 + np.bitwise_count((_HIGH + within * _ONES - sums) & _HIGH)


def units_and_characters(data: np.ndarray, offsets: np.ndarray) -> tuple[Marked, Marked]:
    """The last byte of every unit and the first of every character, in UTF-8 texts laid end to end."""
    words = np.zeros(len(data) // 8 + 1, WORD)
    words.view(np.uint8)[: len(data)] = data
    letters, inner = _letters(words), words & ~(words << np.uint64(1)) & _HIGH
    ends = _HIGH & ~_of_next_byte(inner) & ~(letters & _of_next_byte(letters))
    ends.view(np.uint8)[len(data) :] = 0
    ends.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80
    return Marked(ends), Marked(_HIGH & ~inner)


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the characters before and between two cuts.

    A cut comes after as many units as its number, modulo one more than there are.
    """
    draws, found = [np.asarray(x, np.int64) for x in (first, second)], []
    for row, data, offsets in P.text_chunks(texts):
        ends, characters = units_and_characters(data, offsets)
        before = ends.count_before(offsets)
        units = np.diff(before)
        places = np.sort([x[row : row + len(units)] % (units + 1) for x in draws], axis=0)
        cuts = [np.where(k > 0, ends.find(np.maximum(before[:-1] + k - 1, 0)) + 1, offsets[:-1]) for k in places]
        start, one, two = (characters.count_before(x) for x in (offsets[:-1], *cuts))
        found.append(np.stack([units, one - start, two - one]))
    columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], ["units", "prefix", "middle"])


def _draw(key: Column, number: int) -> Column:
    """One of eight 32-bit numbers that depend on the key alone."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with n_units, form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are rearranged, drawn by key and seed.  Their form is
    ``psm`` (prefix, suffix, middle) or, for ``suffix_first_percent`` of them,
    ``spm``.  All others are ``plain``: their output is the text and their parts
    have no length.  Empty texts, which a null counts as, and texts that hold a
    mark are always plain.  A null key counts as an empty one.  Columns of ``docs`` that have
    the name of a new one are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit("")))
    plain = (text == "") | text.rlike(MARKS) | (_draw(key, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(key, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "units long, prefix long, middle long")
    cut = docs.select(F.struct("*").alias("row"), text.alias("text"), form.alias("form"), cuts(text, _draw(key, 0), _draw(key, 1)).alias("cut"))
    prefix, middle = F.col("cut.prefix"), F.col("cut.middle")
    p, m, s = (F.substring("text", *x) for x in ((F.lit(1), prefix), (prefix + 1, middle), (prefix + middle + 1, F.length("text"))))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), p, F.lit("<S>"), s, F.lit("<M>"), m))
              .when(F.col("form") == "spm", F.concat(F.lit("<S>"), s, F.lit("<P>"), p, F.lit("<M>"), m)).otherwise(F.col("text")))
    cut_only = F.col("form") != "plain"
    new = {"n_units": F.col("cut.units"), "form": F.col("form"), "prefix_chars": F.when(cut_only, prefix),
           "middle_chars": F.when(cut_only, middle), "output": output}
    return cut.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in new], *[c.alias(name) for name, c in new.items()])


def restored(output: Column, form: Column) -> Column:
    """The text from its output and form alone."""
    parts = F.split(output, MARKS, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
