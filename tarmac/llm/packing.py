"""Token sequences of one length: concatenate all documents, then cut.

A first pass tokenizes each partition and counts its tokens.  Prefix sums over those totals tell where
each partition starts in the whole, so a second pass cuts every document on its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import map_batches
from tarmac.session import stage

#: Texts handed to the tokenizer and written at a time.
BATCH = 256
#: How byte-level BPE files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Encoder for the JSON definition of a byte-level BPE tokenizer.

    Added tokens such as ``<|endoftext|>`` get their single id where a text holds them; none are put around texts.
    The vocabulary runs on tiktoken, which gives the same ids several times faster.  That needs ids in
    the order of the merges, which is checked.
    """
    tokenizer = json.loads(definition)
    model, added = tokenizer["model"], tokenizer.get("added_tokens") or []
    if any(token.get(rule) for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("the tokenizer has added tokens that depend on the text around them")
    # Byte-level files write printable Latin-1 bytes as themselves and the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    tokens = sorted((t for t in model["vocab"] if len(t) == 1 and t in byte_of), key=model["vocab"].get) + merged
    if [model["vocab"][t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("the tokenizer's ids do not follow its merges")
    ranks = {bytes(byte_of[c] for c in token): i for i, token in enumerate(tokens)}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on about a million characters of white space in a row
            return np.array(_reference_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@lru_cache(maxsize=2)
def _reference_tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, partition, tokens_before (in the partition), doc_tokens and ids (little-endian uint32)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = load_encoder(definition.value), 0
        partition = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.slice(i, BATCH)
                ids = [np.append(encoder(text.as_py() or ""), end_id).astype("<u4") for text in part.column("text")]
                lengths = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(lengths) - lengths
                before += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(len(ids), partition, np.int32)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "partition", "tokens_before", "doc_tokens", "ids"],
                )

    schema = "doc_id long, partition int, tokens_before long, doc_tokens long, ids binary"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, schema)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; only the last one may be shorter.

    Returns a row per piece of a document: doc_id, start (its place in the document), length,
    ids (little-endian uint32), doc_tokens, sequence_id and offset (its place in the sequence).  Each document
    ends with ``end_id``, so null and empty texts are one token.  Repeated rows are packed again.
    """
    tokenized = stage(tokenize(docs, tokenizer_file, end_id), "token-ids")
    totals = tokenized.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass.
    offsets = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("partition_start"))
    placed = tokenized.join(F.broadcast(offsets), "partition").select(
        "doc_id", (F.col("partition_start") + F.col("tokens_before")).alias("position"), "doc_tokens", "ids"
    )

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * length - F.col("position"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("position"), F.col("doc_tokens")) - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("position") + start - sequence * length).alias("offset"),
        )

    first, last = (F.floor(place / length) for place in (F.col("position"), F.col("position") + F.col("doc_tokens") - 1))
    # Pieces are cut before they become rows, so that no row holds a long document's ids again.
    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
