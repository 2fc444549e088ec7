"""Exact and near duplicates against direct comparison of all texts."""

import hashlib
import random
import re

import pytest

from tarmac.llm import near_dedup
from tarmac.llm.exact_dedup import exact_duplicates
from tarmac.llm.near_dedup import near_duplicates

from .rows import ODD_TEXTS, documents, sentence


def test_exact_duplicates(spark):
    base = sentence(1)
    texts = [base, base.replace(" ", "  "), base.replace(" ", "\n\n\t"), base.upper(), sentence(2), *ODD_TEXTS, "one", "o n e "]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append(i)
    want = {}
    for squeezed, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(squeezed.encode()).hexdigest()
        want |= {i: (keep, len(ids), i == keep, digest) for i in ids}
    got = exact_duplicates(documents(spark, texts), hash_all=True).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got} == want
    assert len(got) == len(texts)


def _shingles(text: str | None, length: int) -> set:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()


@pytest.mark.parametrize("length,block", [(4, near_dedup.BLOCK), (5, 1000)])
def test_near_duplicates(spark, monkeypatch, length, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = []
    for seed in range(12):
        words = sentence(seed, 90).split()
        texts.append(" ".join(words))
        for edits in range(1, 6):
            words[edits * 13] = f"changed{edits}"
            texts.append(" ".join(words).title() if edits == 2 else "  ".join(words))
    # Many copies of one text, each with a few other words, so that some are linked only through others.
    rng = random.Random(3)
    for _ in range(60):
        words = sentence(99, 90).split()
        for place in rng.sample(range(90), rng.randint(1, 4)):
            words[place] = f"other{rng.randrange(1000)}"
        texts.append(" ".join(words))
    texts += ["a b c", "A  b c", "a b c d e f", *ODD_TEXTS, texts[0]]
    sets = [_shingles(text, length) for text in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, texts), length).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}


def test_low_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, ["a b c d"]), percent=60)


def test_large_group_of_edited_copies_loses_no_link(spark):
    """Copies whose similarities to each other spread around the limit, so that many are linked through others only."""
    rng, base, texts = random.Random(8), sentence(7, 150).split(), []
    for _ in range(500):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(2, 7)):
            words[place] = f"other{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    sets, component = [_shingles(text, 5) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if component[i] != component[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    assert 3 < len(set(component)) < 400
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == component
