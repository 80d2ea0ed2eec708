"""Records in permuted order hold every document once and can be read from any slot."""

import os
import random

import numpy as np
import pytest

from cumulus.llm import training_order as T

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_slots_are_a_permutation():
    for total in (1, 2, 3, 5, 17, 1000, 4097):
        placed = T.slots(np.arange(total), total, 7)
        assert sorted(placed) == list(range(total))
    assert (T.slots(np.arange(1000), 1000, 7) != T.slots(np.arange(1000), 1000, 8)).any()


def test_written_records_hold_all_ids(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = [None, "", *(" ".join(rng.choices(["one", "two\n", "thrée", "10"], k=rng.randrange(60))) for _ in range(300))]
    spark.createDataFrame([(t,) for t in texts], "text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(T, "SHARD_RECORDS", 50)
    total = T.write_training_order(docs, f"{tmp_path}/out", RANKS, key=3, length=32)
    got = {r.slot: np.frombuffer(r.record, T.KIND) for r in T.read_training_order(spark, f"{tmp_path}/out", length=32).collect()}
    assert sorted(got) == list(range(total)) and total > 100
    ordered = np.concatenate([got[s] for s in T.slots(np.arange(total), total, 3)]).tolist()
    found = sorted(" ".join(map(str, x)) for x in split_at_end(ordered))
    expected = [" ".join(map(str, tokenizer.encode(t or "").ids)) for t in texts]
    filled = len(found) - len(expected)  # end tokens that fill up a task's last record
    assert found == sorted(expected + [""] * filled) and 0 <= filled < 3 * 32
    later = T.read_training_order(spark, f"{tmp_path}/out", start=77, length=32).select("slot").collect()
    assert sorted(r.slot for r in later) == list(range(77, total))
    assert T.checksums(T.read_training_order(spark, f"{tmp_path}/out", length=32)).count() == total


@pytest.mark.parametrize("setting,value,fails", [("spark.sql.leafNodeDefaultParallelism", "3", False), ("spark.sql.files.maxPartitionBytes", "2000", True)])
def test_other_cores_between_the_scans(spark, tmp_path, monkeypatch, setting, value, fails):
    """Records stay whole when cores come or go; a table split otherwise is an error."""
    texts = [(f"text {k} " * (k % 50),) for k in range(900)]
    spark.createDataFrame(texts, "text string").repartition(2).write.parquet(f"{tmp_path}/docs")
    place = T._placed

    def later(*given):
        spark.conf.set(setting, value)
        return place(*given)

    monkeypatch.setattr(T, "_placed", later)
    write = lambda: T.write_training_order(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/out", RANKS, length=32)
    try:
        if fails:
            with pytest.raises(Exception, match="other documents"):
                write()
        else:
            total = write()
            got = T.read_training_order(spark, f"{tmp_path}/out", length=32)
            ids = np.concatenate([np.frombuffer(r.record, T.KIND) for r in got.collect()])
            assert got.count() == total and (ids == 50256).sum() >= len(texts)
    finally:
        spark.conf.unset(setting)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "text string").write.parquet(f"{tmp_path}/docs")
    assert T.write_training_order(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/out", RANKS) == 0
    assert T.checksums(T.read_training_order(spark, f"{tmp_path}/out")).count() == 0


def split_at_end(ids):
    own = []
    for x in ids:
        if x == 50256:
            yield own
            own = []
        else:
            own.append(x)
