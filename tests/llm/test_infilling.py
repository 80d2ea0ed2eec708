"""Rearranged texts against splitting with the pattern that defines a unit."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cumulus.llm import infilling as I


def test_units_and_cuts_equal_the_pattern():
    rng = random.Random(5)
    texts = [None, "", "a", "é", "Zz[`{@", "x" * 4000, "日本 語", "\U0001f600a\U0001f600", *("".join(
        rng.choices("abzAZ@[`{ \n0é漢\U0001f600\x7f", k=rng.randrange(90))) for _ in range(400))]
    first, second = (np.array([rng.randrange(2**32) for _ in texts]) for _ in range(2))
    got = I._cuts(pa.array(texts), pa.array(first), pa.array(second)).to_pylist()
    for text, a, b, found in zip(texts, first, second, got):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        one, two = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        assert found == {"units": len(units), "prefix": len("".join(units[:one])), "middle": len("".join(units[one:two]))}


def test_output_gives_the_text_back(spark):
    texts = [None, "", "has <S> in it", "<P", "ends in <", "S> one", *(f"Naïve text {k} <\n" * k for k in range(1, 120))]
    docs = spark.createDataFrame([(k if k != 7 else None, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, form string")
    made = I.fill_in_middle(docs, percent=80, suffix_first_percent=50)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("again", I.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and all(r.again == (r.text or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        if r.form == "plain":
            assert r.output == (r.text or "") and r.prefix_chars is None
        else:
            parts = re.split("<[PSM]>", r.output)
            assert [len(parts[1 if r.form == "psm" else 2]), len(parts[3])] == [r.prefix_chars, r.middle_chars]
    assert all(r.form == "plain" for r in rows if not r.text or re.search("<[PSM]>", r.text))
    assert I.fill_in_middle(docs.where("false")).count() == 0
