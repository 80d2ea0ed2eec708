"""Conversations read back from the formatted text, with texts made up to imitate the template."""

import hashlib
import random

from pyspark.sql import functions as F

from cumulus.llm.chat import digests, escaped, format_conversations, unescaped

PARTS = ["###", "### assistant: ", "</turn>", "\n</turn>\n", "\\", "\\\\", "#", "</turn", ">", "\n", "$1", "%3A", "%", ":", "é🙂", "ok", " "]


def test_round_trip(spark):
    rng = random.Random(1)
    made = lambda n: "".join(rng.choices(PARTS, k=rng.randrange(n)))
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "sys:tem", "a%3Ab", None, made(4)]), rng.choice([None, made(9)]))
            for c in range(400) for t in range(rng.randrange(1, 6))]
    rows += [(None, None, "assistant", "no id"), (900, None, "user", "b"), (900, 1, "user", "b"), (900, 1, "user", "b"), (900, 1, "user", "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    turns = {}
    for c, t, role, text in rows:
        turns.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for c, own in turns.items():
        loss = "".join(x[3] for x in sorted(own) if x[2] == "assistant")
        expected[c] = (len(own), sha("".join(f"{x[2]}\n{x[3]}\n" for x in sorted(own))), len(loss), sha(loss))
    formatted = format_conversations(table)
    assert {r.conv_id: tuple(r)[1:5] for r in digests(formatted).collect()} == expected
    assert format_conversations(table.limit(0)).count() == 0
    plain = formatted.where("conv_id is null").first()
    assert plain.formatted == "### assistant: no id\n</turn>\n" and [tuple(s) for s in plain.loss_spans] == [(15, 5)]


def test_long_runs_of_backslashes_take_no_longer(spark):
    """Made-up texts of a million backslashes, with and without a mark behind them."""
    texts = ["\\" * 1_000_000, "\\" * 1_000_000 + "###", "a\\###\\\\</turn>###"]
    row = spark.createDataFrame([(t,) for t in texts], "text string").select(F.col("text"), escaped(F.col("text")).alias("safe"))
    assert [len(r.safe) - len(r.text) for r in row.collect()] == [0, 1, 3]
    assert row.where(unescaped(F.col("safe")) == F.col("text")).count() == 3
