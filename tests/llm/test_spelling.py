"""Spelling variants against direct comparison of all words.  All words are made up."""

import random
from collections import Counter

import pytest

from tarmac.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        near[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
    roots = {}
    for word in counts:
        roots[word] = word
        while forms[roots[word]]:
            roots[word] = forms[roots[word]]
    return {w: (forms[w], roots[w], n, near[w], counts[forms[w]] if forms[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("tile", [4, 128])
def test_variants_equal_direct_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(5)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abñ", k=rng.randint(5, 9)))
        counts[word] = rng.randint(3, 40)
        for _ in range(4):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "éz"]) + word[at + rng.randint(0, 1) :]
            counts[word] = rng.randint(1, 12)
    counts |= {"aaaaaa": 5, "aaaaaaa": 11, "aaaaa": 5, "x" * 3000: 3, "x" * 2999 + "y": 7, "tie" * 2: 4}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    known = Counter({word: n for word, n in counts.items() if len(word) >= 5 and n >= 3})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(known)
    assert len(found) == len(known)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straße ÄRGER x1y İstanbul don't"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.document_words(docs).collect()] == ["straße", "Ärger", "x", "y", "stanbul", "don", "t"]
    assert [r.word for r in spelling.document_words(docs, 5).collect()] == ["straße", "Ärger", "stanbul"]
