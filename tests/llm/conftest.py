"""Made-up documents with odd rows, for all operators on text."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, shard int, kept boolean, row string"


def made_up_documents() -> list[tuple]:
    """Random words; copies, near copies, shared passages, nulls and long texts.

    The columns after the text have names that operators use themselves.
    """
    rng = random.Random(5)
    words = [a + b for a in ("th", "er", "On", "ß", "é") for b in ("a", "ing", "tion", ".", "S")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = text(40), text(300)
    texts = [None, "", " \n\t ", "one", "two  words", passage, long, long, long + " end"]
    texts += [text(rng.randint(1, 90)) for _ in range(12)]
    texts += [f"{text(15)}\n{passage}\n{text(15)} {k}" for k in range(4)]
    changed = long.split(" ")
    for k in range(4):  # a chain of near copies
        changed[20 * k + 5] = f"new{k}"
        texts.append(" ".join(changed))
    texts += ["x" * 5000, "<|endoftext|> a\\|b </s>", text(3000)]
    rows = [(k, t, k, True, "r") for k, t in enumerate(texts)]
    return rows + [rows[8], (3, "other text with the id of one", 0, None, None),
                   (None, passage, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
