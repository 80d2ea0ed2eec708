"""SentencePiece ids of whole texts, and texts from ids.

Ids are the best path through each word, found as Viterbi does: every place in a
word keeps the last piece of the best path to it, and the path is read back from
the end.  Distinct words advance together, place by place; hashes of their
substrings probe the sorted piece keys.

The vocabulary's model defines ids by merging neighbours, the best score first.
So a step of a path is allowed only where merging would leave its two pieces
apart.  Exactly one path has only such steps, and it equals what merging gives.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import packed as P

BLANK = "▁"
#: Longer words go to the sentencepiece library, as few words would advance together.
LONG_WORD = 300
#: A process keeps the distinct words it met until they have about so many ids, then begins anew.
REMEMBERED = 4_000_000
_BEGINNING = np.uint64(44)


class Pieces:
    """Encoder and decoder for a merging SentencePiece model with byte fallback.

    A piece is known by its place in the sorted keys; -1 is a character without a piece.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        self.text = [self.library.id_to_piece(k) for k in ids]
        normal = np.array([k for k in ids if not (self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k))])
        chars = np.frombuffer("".join(self.text[k] for k in normal).encode("utf-32-le"), np.uint32)
        length = np.array([len(self.text[k]) for k in normal])
        start, sums = np.cumsum(length) - length, self.sums(chars)
        keys = P.span_hashes(sums, start, start + length)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], normal[order]
        #: Where to begin the search for a key, by its first 20 bits.
        self.first = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << _BEGINNING).astype(np.int32)
        self.keys = np.append(self.keys, np.uint64(2**64 - 1))
        self.length = np.append(length[order], 1)
        score = np.append([self.library.get_score(int(k)) for k in self.ids], 0)
        #: Merging makes pieces in falling order of score; characters are there from the start.
        self.made = np.where(self.length == 1, np.inf, score)
        self.split(sums, start[order])
        self.forget()
        self.bytes = {int(self.text[k][3:5], 16): k for k in ids if self.library.is_byte(k)}
        plain = [b"" if self.library.is_control(k) or self.library.is_unknown(k) else self.text[k].replace(BLANK, " ").encode() for k in ids]
        for value, k in self.bytes.items():
            plain[k] = bytes([value])
        self.plain = np.array(plain, object)

    @staticmethod
    def sums(chars: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * P.powers(len(chars))[0][: len(chars)], out=sums[1:])
        return sums

    def find(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place in the sorted pieces of every substring, or -1."""
        keys = P.span_hashes(sums, start, end)
        at = self.first[keys >> _BEGINNING]
        own = self.keys[at]
        behind = np.flatnonzero(own < keys)
        while len(behind):
            at[behind] += 1
            own[behind] = self.keys[at[behind]]
            behind = behind[own[behind] < keys[behind]]
        return np.where(own == keys, at, -1)

    def split(self, sums: np.ndarray, start: np.ndarray) -> None:
        """Find the two pieces that each piece is merged from, and which pieces merging can make.

        Runs of blanks all have one score.  Merging starts from the left, so their longest left piece counts.
        """
        self.left, self.right = np.full((2, len(self.length)), -1, np.int32)
        self.possible = self.length == 1
        for n in range(2, self.length.max() + 1):
            whole = np.flatnonzero(self.length == n)
            for k in range(1, n):
                a, b = start[whole], start[whole] + k
                left, right = self.find(sums, a, b), self.find(sums, b, a + n)
                real = ((left >= 0) | (k == 1)) & ((right >= 0) | (k == n - 1)) & self.possible[left] & self.possible[right]
                real &= np.minimum(self.made[left], self.made[right]) >= self.made[whole]
                own = np.flatnonzero(real)
                own = own[self.apart(sums, b[own], left[own], right[own], self.made[whole[own]])]
                self.left[whole[own]], self.right[whole[own]], self.possible[whole[own]] = left[own], right[own], True

    def apart(self, sums: np.ndarray, border: np.ndarray, left: np.ndarray, right: np.ndarray, least: np.ndarray | float = -np.inf) -> np.ndarray:
        """Whether merges with a score above ``least`` never cross the border between two pieces.

        Goes back through the merges that made the pieces, the latest first.  A merge across the
        border would have come before the next one on either side if its score is higher; of
        equal scores the one further left comes first.
        """
        whole, rest = np.ones(len(border), bool), np.arange(len(border))
        next_left = next_right = np.broadcast_to(np.asarray(least, float), len(border))
        while len(rest):
            both = self.find(sums, border - self.length[left], border + self.length[right])
            score = np.where(both >= 0, self.made[both], -np.inf)
            crossed = (score > next_left) & (score >= next_right)
            whole[rest[crossed]] = False
            on = np.flatnonzero(~crossed & ((self.length[left] > 1) | (self.length[right] > 1)))
            rest, border, left, right, next_left, next_right = (x[on] for x in (rest, border, left, right, next_left, next_right))
            a, b = self.made[left], self.made[right]
            undo = a < b
            next_left, next_right = np.where(undo, a, next_left), np.where(undo, next_right, b)
            left, right = np.where(undo, self.right[left], left), np.where(undo, right, self.left[right])
        return whole

    def paths(self, chars: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(words, where in the word a piece begins, piece) for all pieces on the best paths of words laid end to end, from the last to the first."""
        sums, start, base = self.sums(chars), np.cumsum(length) - length, np.cumsum(length + 1) - length - 1
        word, place = P.owners(length), P.ranges(np.ones(len(length), np.int64), length)
        # The last piece of the path to every place.  One piece is right for each; where no longer one is, it is the single character.
        last = np.full(int((length + 1).sum()), -1, np.int32)
        steps = []
        for n in range(1, self.length.max() + 1):
            on = place >= n
            word, place = word[on], place[on]
            end = start[word] + place
            piece = self.find(sums, end - n, end)
            if n == 1:
                last[base[word] + place] = piece
                continue
            known = np.flatnonzero((piece >= 0) & self.possible[piece])
            steps.append((place[known], base[word[known]] + place[known], end[known] - n, piece[known]))
        place, at, border, piece = map(np.concatenate, zip(*steps))
        order = np.argsort(place.astype(np.uint16), kind="stable")  # numpy sorts 16-bit numbers in linear time
        place, at, border, piece = (x[order] for x in (place, at, border, piece))
        for a, b in zip(bounds := P.runs(place), bounds[1:]):
            before = at[a:b] - self.length[piece[a:b]]
            allowed = self.length[piece[a:b]] == place[a]
            later = np.flatnonzero(~allowed)
            allowed[later] = self.apart(sums, border[a:b][later], last[before[later]], piece[a:b][later])
            last[at[a:b][allowed]] = piece[a:b][allowed]
        words, left = np.arange(len(length)), length
        while len(words):
            piece = last[base[words] + left]
            left = left - self.length[piece]
            yield words, left, piece
            words, left = words[left > 0], left[left > 0]

    def encode_words(self, joined: str, chars: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a text, laid end to end, and the number of ids of each word."""
        owner, place, ids = [], [], []
        for k in np.flatnonzero(length > LONG_WORD):
            found = self.library.encode(joined[start[k] : start[k] + length[k]].replace(BLANK, " ")[1:])
            owner.append(np.full(len(found), k))
            place.append(np.arange(len(found)) * 8)
            ids.append(np.array(found))
        own = np.flatnonzero(length <= LONG_WORD)
        for words, a, piece in self.paths(chars[P.ranges(start[own], length[own])], length[own]) if len(own) else ():
            word, known = own[words], piece >= 0
            owner.append(word[known])
            place.append(a[known] * 8)
            ids.append(self.ids[piece[known]])
            for k in np.flatnonzero(~known):  # characters without a piece become bytes
                data = joined[start[word[k]] + a[k]].encode()
                owner.append(np.full(len(data), word[k]))
                place.append(a[k] * 8 + np.arange(len(data)))
                ids.append(np.array([self.bytes[x] for x in data]))
        owner, place, ids = map(np.concatenate, (owner, place, ids))
        return ids[np.lexsort((place, owner))].astype(np.int32), np.bincount(owner, minlength=len(start))

    def forget(self) -> None:
        """Begin with no remembered words: their sorted keys, where their ids are, how many, and all ids."""
        self.met, self.at, self.n = np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.met_ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, laid end to end, and the number of ids of each text."""
        whole = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
        offsets = np.cumsum([0, *map(len, whole)])
        joined = "".join(whole)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        blank = chars == ord(BLANK)
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(chars))
        keys, first, which = np.unique(P.span_hashes(self.sums(chars), begin, end), return_index=True, return_inverse=True)
        if len(self.met_ids) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.met, keys)
        new = np.flatnonzero(self.met[at] != keys)
        if len(new):
            ids, n = self.encode_words(joined, chars, begin[first[new]], (end - begin)[first[new]])
            self.met = np.insert(self.met, at[new], keys[new])
            self.at = np.insert(self.at, at[new], len(self.met_ids) + np.cumsum(n) - n)
            self.n = np.insert(self.n, at[new], n)
            self.met_ids = np.concatenate([self.met_ids, ids])
            at = np.searchsorted(self.met, keys)
        at = at[which]
        total = np.concatenate([[0], np.cumsum(self.n[at])])
        return self.met_ids[P.ranges(self.at[at], self.n[at])], np.diff(total[np.searchsorted(begin, offsets)])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.plain[ids]).decode(errors="replace")[1:]


@lru_cache(1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _encoded(model: bytes) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in P.text_chunks(batch.column(1)):
                whole = data.tobytes()
                texts = [whole[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
                ids, n = pieces(model).encode(texts)
                at = np.append(0, np.cumsum(n)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), pa.ListArray.from_arrays(pa.array(at), pa.array(ids))], ["row", "ids"])

    return encode


def _decoded(model: bytes) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pieces(model).decode(x) for x in ids], pa.string()),
                                              pa.array([zlib.crc32(np.ascontiguousarray(x)) for x in ids], pa.int64())], ["row", "text", "ids_crc32"])

    return decode


def _applied(df: DataFrame, column: str, run: Callable, new: dict[str, str]) -> DataFrame:
    rest = [c for c in df.columns if c != column and c not in new]
    rows = df.select(F.struct(*rest).alias("row"), F.col(column))
    schema = rows.select("row").schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema).select("row.*", *new)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``ids``, the model's ids of the whole text; a null or empty text has none."""
    from pyspark.sql.types import ArrayType, IntegerType

    with open(model_path, "rb") as file:
        return _applied(docs, text_col, _encoded(file.read()), {"ids": ArrayType(IntegerType())})


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Replace ids by ``text`` and ``ids_crc32``, the checksum of the ids; null ids are an empty text."""
    with open(model_path, "rb") as file:
        return _applied(encoded, ids_col, _decoded(file.read()), {"text": "string", "ids_crc32": "long"})
