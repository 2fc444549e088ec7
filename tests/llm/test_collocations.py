"""Collocations against direct counts of all phrases.  All texts are made up."""

import random
import re
from collections import Counter

import pytest

from tarmac.llm import collocations

from .rows import SCHEMA, ODD_TEXTS


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        of_lang = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [word for word in re.split("[ \t]+", piece) if word]
            of_lang.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        kept = {phrase: a for phrase, a in f.items() if a >= min_count and len(phrase) > 1}
        scored = []
        for phrase, a in kept.items():
            if any(
                100 * b >= 80 * a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                for longer, b in kept.items()
                if len(longer) > len(phrase)
            ):
                continue
            cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("budget,bytes_at_once,top", [(500_000, 1 << 20, 2000), (20, 300, 15)])
def test_collocations_equal_direct_counts(spark, monkeypatch, budget, bytes_at_once, top):
    monkeypatch.setattr(collocations, "BUDGET", budget)
    monkeypatch.setattr(collocations, "SLICE", bytes_at_once)
    rng = random.Random(11)
    vocabulary = ["The", "the", "of", "new", "York", "é", "ÉA", "x-y", "straße", "漢字", "a", "b"]
    phrases = ["new York city hall", "as soon as", "the\tthe", "é ÉA"]
    rows = []
    for i in range(400):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
        rows.append(("".join(part + rng.choice([" ", " ", "  ", ", ", "\n"]) for part in parts), rng.choice(["en", "de", None, "und"])))
    rows += [(text, "en") for text in ODD_TEXTS if text is None or len(text) < 40_000] + [("word " * 3000, "en")]
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, (text, lang) in enumerate(rows)], SCHEMA)
    found = collocations.collocations(docs, min_count=30, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 30, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
