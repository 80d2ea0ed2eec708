"""Byte-pair token ids of whole texts, from a public vocabulary file.

Texts repeat most of their words, so a task splits them into the vocabulary's
pre-tokens with array operations, encodes each distinct pre-token once and
looks the others up.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cumulus.llm import packed as P

#: Splits texts into pre-tokens; ``starts`` finds the same places with arrays.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern's ``\s`` has it.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Stands for the end of a text; its id follows all ranks.  Like the tokenizer, the encoder takes it for that id in texts, too.
END = "<|endoftext|>"
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(1)
def character_classes() -> np.ndarray:
    first = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[list(WHITE_SPACE)] = _SPACE
    return table


def starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts begin that are laid end to end as code points."""
    n = len(chars)
    kind = character_classes()[chars]
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    space = kind == _SPACE
    begins = text_start[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (chars[:-1] == 0x20) & ~space[1:] & ~text_start[1:-1]
    begins &= ~after_blank
    # The last white space before other characters stands alone or joins them.
    begins[:-1] |= space[:-1] & ~space[1:] & ~text_start[1:-1]
    padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
    quotes = np.flatnonzero(begins & (chars == 0x27))
    left = offsets[np.searchsorted(offsets, quotes, "right")] - quotes  # characters of the text from the quote on
    for suffix in SUFFIXES:
        match = left > len(suffix)
        for k, letter in enumerate(suffix, 1):
            match &= padded[quotes + k] == ord(letter)
        at = quotes[match]
        begins[at + 1] = False
        ends = at + 1 + len(suffix)
        begins[ends[ends < n]] = True
    return np.flatnonzero(begins)


class TokenIds:
    """Encoder for the ranks in a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("byte-pair", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.end = self.encoding.n_vocab
        self.known: dict[int, bytes] = {}

    def _begins(self, text: str, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pre-tokens begin; an end token is one, and parts its text in two."""
        at = np.array([m.start() for m in re.finditer(re.escape(END), text)], np.int64)
        at = at[np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(END), "left")]
        if not len(at):
            return starts(chars, offsets)
        begin = starts(chars, np.unique(np.concatenate([offsets, at, at + len(END)])))
        last = np.searchsorted(at, begin, "right") - 1
        return begin[(last < 0) | (begin == at[last]) | (begin >= at[last] + len(END))]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, laid end to end, and the number of ids of each text."""
        text = data.tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        offsets = before[offsets]
        begin = self._begins(text, chars, offsets)
        end = np.append(begin[1:], len(chars))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * P.powers(len(chars))[0][: len(chars)], out=sums[1:])
        distinct, first, which = np.unique(P.span_hashes(sums, begin, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        keys, found = distinct.tolist(), []
        for key, a, b in zip(keys, begin[first].tolist(), end[first].tolist()):
            ids = self.known.get(key)
            if ids is None:
                own = [self.end] if text[a:b] == END else self.encoding.encode_ordinary(text[a:b])
                ids = self.known[key] = np.array(own, np.uint32).tobytes()
            found.append(ids)
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.uint32)
        used = length[which]
        ids = ids[P.ranges((np.cumsum(length) - length)[which], used)]
        total = np.concatenate([[0], np.cumsum(used)])
        return ids, np.diff(total[np.searchsorted(begin, offsets)])


@lru_cache(1)
def encoder(ranks: bytes) -> TokenIds:
    return TokenIds(ranks)


def read_ranks(path: str) -> bytes:
    """A vocabulary file's content; tasks get it with their code, as they may not see the path."""
    with open(path, "rb") as file:
        return file.read()


def documents_with_end(texts: pa.Array, ranks: bytes, end: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, number of ids of each text) for runs of texts, where ``end`` follows each text's own ids."""
    for row, data, offsets in P.text_chunks(texts):
        ids, n = encoder(ranks).encode(data, offsets)
        yield row, np.insert(ids, np.cumsum(n), end), n + 1
