"""Small documents with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, nulls, empty and long texts; `size` and `key` clash with added names."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(60, 200)) for _ in range(30)]
    passage = sentence(rng, 90)
    words = texts[0].split()
    texts += [texts[0], " ".join([*words[:-1], "changed"]), f"{texts[1]}\n{passage}", f"{passage}  {texts[2]}", f"{texts[3]} {passage} {passage}"]
    texts += [None, "", " \t\n", "one", "a" * 3000, sentence(rng, 9000), "é日本 ▁ 😀  x " * 40]
    found = [(i, t, "xx" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "own", None) for i, t in enumerate(texts)]
    return [*found, found[4], (None, texts[5], None, None, None, None), (6, texts[7], "xx", "s1", None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def spark():
    import tempfile

    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[8]").config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="liftledger-llm-"))
    return session
