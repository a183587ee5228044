"""Small made-up corpora with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that operators might use for columns of their own.
CLASHING = ("id", "row", "size", "set", "key", "words", "spans", "lines", "version", "_row", "n_words", "target")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    """Made-up prose."""
    common = "the of and to in is that it for with".split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(4000)}x" for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Rows of a documents table: copies, near copies, shared passages, blank, tiny, NULL and long texts."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \t\n ", "one", "Two words", "ab" * 200, "é" * 90, "x" * 5000]
    passage = sentence(rng, 60)
    base = [sentence(rng, n) for n in (3, 5, 9, 40, 120, 300, 900)]
    texts += base + base[2:] + [passage] * 3
    for text in base[3:]:
        for edits in (1, 2, 12):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "Changed"
            texts.append(" ".join(words))
    texts += [sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 50 + i) for i in range(14)]
    texts.append("\n".join([sentence(rng, 12)] * 40) + sentence(rng, 20_000))
    rows = [(i * 3, t, "en", ["b", "a", None, "c"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9]]


@pytest.fixture(scope="session")
def documents(spark, corpus) -> DataFrame:
    """The corpus with extra columns whose names clash with likely internal ones."""
    table = spark.createDataFrame(corpus, SCHEMA).repartition(3)
    return table.select("*", *[F.lit(None).cast("string").alias(c) for c in CLASHING])


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
