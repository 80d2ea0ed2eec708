"""Piece ids equal the sentencepiece library's, and texts come back."""

import os
import random

import numpy as np
import sentencepiece

from cumulus.llm.pieces import decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "ing", "a", "Ab", " ", "  ", "\n", "\t", "é", "日本", "🙂", "☃", "!", "...", "123", "<s>", "ss", "x" * 9, " "]


def test_ids_equal_the_library(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "   a", "ab" * 400, *("".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(1500))]
    texts += [" " * a + word + " " * b for a in (2, 14, 15, 16, 40) for b in (0, 1, 17) for word in ("", "the", "☃")]
    texts += [rng.choice("=-_*#a0") * rng.randrange(1, 400) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    encoded = encode_pieces(docs, MODEL).cache()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
