"""Small document tables for the corpus tests.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
BENCHMARK = "item_id long, text string"


def sentence(seed: int, n: int = 60) -> str:
    """Text that is the same for the same seed and shares nothing but chance words with others."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "one", "é漢字 👩‍👧 ß", "word " * 40_000, "7" * 3_000, "a@" * 500, "x" * 50_000, "\x00\r\n\x0b"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with ids from 0, two columns named like what operators add, and nulls in the others."""
    rows = [(i, text, None, None, None, "mine", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", kept string, size int")
