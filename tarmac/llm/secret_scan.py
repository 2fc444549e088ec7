"""Secrets in texts: one automaton finds keywords, patterns are tried only where one stands, and checksums
confirm secrets that carry one."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Documents whose results are written at a time.
BATCH = 256
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _ends_in_checksum(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the others after the prefix, in base 62."""
    body, checksum = match[1], match[2].decode()
    return sum(BASE_62.index(digit) * 62**place for place, digit in enumerate(reversed(checksum))) == zlib.crc32(body)


@dataclass(frozen=True)
class Kind:
    """A match of ``pattern`` counts if it starts with one of ``keywords``, in any case, and is ``valid``."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


#: In ``DIGIT_RUNS`` every lower-case hexadecimal digit reads 0, so that runs of them have a keyword too.
DIGIT_RUNS = bytes(ord("0") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
HEX_KEYWORD = "0" * 24

KINDS = [
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda match: len(match[1]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
    Kind("hex", (HEX_KEYWORD,), re.compile(rb"[0-9a-f]+"), lambda match: len(match[0]) >= 24),
    Kind(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        _ends_in_checksum,
    ),
]


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """One automaton for keywords in lower-case text and one for runs of digits."""
    plain, digits = ahocorasick.Automaton(), ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            (digits if keyword == HEX_KEYWORD else plain).add_word(keyword, (number, len(keyword)))
    plain.make_automaton()
    digits.make_automaton()
    return plain, digits


def _starts(data: bytes) -> dict[int, list[int]]:
    """Where keywords of each kind start, in order."""
    plain, digits = _automata()
    hits: dict[int, list[int]] = {}
    for last, (number, length) in plain.iter(data.lower().decode("latin-1")):
        hits.setdefault(number, []).append(last + 1 - length)
    # Long runs are rare, so the automaton only reads texts that have one.
    runs = data.translate(DIGIT_RUNS)
    if HEX_KEYWORD.encode() in runs:
        for last, (number, length) in digits.iter_long(runs.decode("latin-1")):
            hits.setdefault(number, []).append(last + 1 - length)
    return hits


def secrets_in(data: bytes) -> list[tuple[str, int, int, str]]:
    """kind, start, end and text of each secret in UTF-8 ``data``, by start and then in the order of KINDS."""
    found = []
    for number, starts in _starts(data).items():
        kind, free = KINDS[number], 0
        for start in starts:
            if start >= free and (match := kind.pattern.match(data, start)):
                free = match.end()
                if kind.valid(match):
                    found.append((start, number, free))
    if found and not data.isascii():
        inner = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
        found = [(start, number, end, int(inner[start])) for start, number, end in found]
    return [
        (KINDS[number].name, start - sum(inner), end - sum(inner), data[start:end].decode())
        for start, number, end, *inner in sorted(found)
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in whole texts: a row per document with doc_id and ``secrets``, an array of kind, start, end, secret.

    Positions are code points from 0, the end exclusive.  Secrets are the leftmost matches and do not overlap within a
    kind; one that fails its check is dropped.  Null and empty texts have none.  Repeated rows are searched again, and
    no row leaves its task.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long, secret: string>>"
    spans = StructType.fromDDL(schema)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())])
    names = span.names

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.slice(i, BATCH)
                found = [
                    [dict(zip(names, secret)) for secret in secrets_in(text.as_py() or b"")]
                    for text in part.column("text").cast(pa.binary())
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    doc_id = StructField("doc_id", docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(find, StructType([doc_id, *spans.fields]))
