"""Shards of equal size, and token sequences that give the documents back."""

import os

import numpy as np
from tokenizers import Tokenizer

from tarmac.llm.packing import load_encoder, pack
from tarmac.llm.sharding import shard_by_bytes

from .rows import ODD_TEXTS, documents, sentence


def test_shards_are_equal_and_numbered_without_gaps(spark):
    texts = [sentence(i, 5 + i % 50) for i in range(1500)] + [sentence(0)] * 700 + [None, ""]
    rows = shard_by_bytes(documents(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    total = sum(r["size"] for r in rows)
    for shard in range(8):
        mine = [r for r in rows if r.shard == shard]
        assert abs(sum(r["size"] for r in mine) - total / 8) <= 0.001 * total / 8 + 2 * max(r["size"] for r in rows)
        assert sorted(r.slot for r in mine) == list(range(len(mine)))


def test_packed_pieces_give_the_tokens_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [sentence(i, 200) for i in range(30)] + ODD_TEXTS + ["<|endoftext|> it's 12,5  x\n\n y ", "a <|endoftext|><|endoftext|>b <|endoftext", "one"]
    pieces = pack(documents(spark, texts).repartition(3), path, length=128).collect()
    sequences: dict[int, dict[int, int]] = {}
    for i, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in mine] == np.cumsum([0, *[p.length for p in mine]])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(ids)}
    for p in pieces:
        taken = sequences.setdefault(p.sequence_id, {})
        assert p.offset not in taken
        taken[p.offset] = p.length
    for number, taken in sequences.items():
        ends = np.cumsum([taken[offset] for offset in sorted(taken)])
        assert sorted(taken) == [0, *ends[:-1].tolist()]
        assert ends[-1] == 128 or number == max(sequences)


def test_long_white_space_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = load_encoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    for space in " \t\n":
        text = f"a {space * 2_000_000}b c"
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
