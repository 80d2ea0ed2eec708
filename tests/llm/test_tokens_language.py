"""Token ids, packing and language identification."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cumulus.llm.language import identify_language
from cumulus.llm.packing import best_fit, exchange, pack_documents
from cumulus.llm.token_ids import documents_with_end, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ALPHABET = ["a", "s", "'", "'s", "'re", "don't", " ", "  ", "\n", "\t", " ", " ", "7", "½", "é", "日本", "🙂", "!", "?!", "<|endoftext|>", "\x1c", "ll", "'LL", "\r\n"]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_the_tokenizer(plain):
    rng = random.Random(3)
    texts = [None, "", " ", *("".join(rng.choices(ALPHABET, k=rng.randrange(1, 30))) for _ in range(3000))]
    got = [list(x) for _, ids, n in documents_with_end(pa.array(texts), read_ranks(RANKS)) for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [plain(t) for t in texts]


def test_packing_places_every_token_once(spark, plain):
    rng = random.Random(4)
    rows = [(None, "a"), (1, None), (2, ""), (3, "b " * 500), (3, "b " * 500)] + [(i, " ".join(rng.choices(ALPHABET, k=rng.randrange(120)))) for i in range(10, 200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    pieces = pack_documents(docs.limit(0), RANKS).collect()
    assert pieces == []
    found, full = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, RANKS, capacity=64).collect():
        found[p.doc_id].append((p.start, p.length, p.ids_crc32, p.piece))
        full[p.sequence_id].append((p.offset, p.length))
    expected, total = defaultdict(list), 0
    for i, text in rows:
        ids = np.array(plain(text), np.uint32)
        total += len(ids)
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        expected[i] += [(a, b - a, zlib.crc32(ids[a:b].tobytes()), k) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for places in full.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == list(ends[:-1]) and ends[-1] <= 64
    assert len(full) <= 1.02 * total / 64 + 1


def test_exchange_empties_bins():
    assert len(exchange([6, 4, 4, 3, 3], [[0, 3], [1, 2], [4]], 10)) == 2
    for seed in range(30):
        rng = random.Random(seed)
        sizes = [rng.randrange(1, 100) for _ in range(300)]
        bins = best_fit(sizes, 100)
        after = exchange(sizes, [list(b) for b in bins], 100)
        assert sorted(k for b in after for k in b) == list(range(300)) and len(after) <= len(bins)
        assert all(sum(sizes[k] for k in b) <= 100 for b in after)


def test_language_on_held_out_texts(spark):
    # Invented syllable languages that share some syllables.
    rng = random.Random(6)
    syllables = {"xa": "ka lo mi ra ta", "xb": "sch ung lo en ra", "xc": "eau mi oir et ta"}
    rows = [(i, lang, " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(rng.randrange(5, 60))))
            for i in range(600) for lang in [rng.choice(list(syllables))]]
    odd = [(900, None, None), (901, "xa", ""), (902, "xa", "12 !?"), (903, None, "schungen schungen"), (904, "xb", None)]
    docs = spark.createDataFrame([(i, lang, t, 0) for i, lang, t in rows + odd], "doc_id long, lang string, text string, score int")
    got = {r.doc_id: r for r in identify_language(docs, F.col("doc_id") % 3 > 0).collect()}
    held = [(got[i].lang_pred, lang) for i, lang, _ in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) > 0.97 * len(held)
    assert [got[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "xb", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_language(docs, F.lit(False)).collect()} == {"und"}
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0
