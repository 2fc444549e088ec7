"""Words of texts: as columns, or hashed all at once with numpy inside Spark tasks."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES = np.arange(256)
#: Bytes of a word that ends at white space only.
NO_WHITE_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of a word made of ASCII digits, ASCII letters and all other characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def lower_ascii(text: Column | str) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike("[A-Z]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(text)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None, in_word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z count as a-z."""
    return hash_words((text or "").encode("utf-8", "surrogatepass"), in_word)[1]


def hash_words(text: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 text starts, and its hash as in :func:`word_hashes`."""
    data = np.frombuffer(text, np.uint8)
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return edges, np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), FACTOR))
    return edges[::2], mix(np.add.reduceat(LOWER[data[inside]] * powers[places], firsts))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words; empty if there are fewer words."""
    n = len(hashes) - length + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        runs = runs * FACTOR + hashes[i : i + n]
    return mix(runs)
