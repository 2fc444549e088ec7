"""Phrases whose words belong together, per language, counted in truncated suffix trees.

A suffix is a word with the DEPTH - 1 words that follow it in its piece of text.  No phrase is more frequent than its parts, so
a suffix is cut where a word or a pair of words is too rare.  Frequencies of words and pairs then tell how the suffixes are
grouped by prefix, so that each group fits into a memory budget.  Each group is sorted into its subtrees on its own, and the
totals below a node are the occurrences of its phrase.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import slots, words
from tarmac.session import stage

#: Words in the longest phrases.
DEPTH = 4
#: Suffixes that a group has on average at most.
BUDGET = 500_000
#: Bytes of text that are hashed at a time; texts are cut only between pieces.
SLICE = 1 << 20
#: Bits in the largest filter that tasks get.
MOST_BITS = 1 << 26
UNKNOWN = "und"
BREAK = re.compile(rb"[.,;:!?\n-\r]")
_BYTES = [bytes([b]) for b in range(256)]
BREAKS = np.array([bool(BREAK.match(b)) for b in _BYTES])
IN_WORD = np.array([not BREAK.match(b) and b not in b" \t" for b in _BYTES])


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word and n of every word of the texts, A-Z in lower case; a null language is ``und``."""
    found = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.explode(F.split("text", r"[ .,;:!?\t-\r]+")).alias("word"))
    return found.where("word <> ''").groupBy("lang", words.lower_ascii("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _keys(texts: list[bytes], langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each word with its language, and whether the next word is in the same piece."""
    data = b"\n".join(texts)
    starts, hashes = words.hash_words(data, IN_WORD)
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    text_starts = np.cumsum([0, *[len(text) + 1 for text in texts[:-1]]])
    of_word = np.array([seeds[lang] for lang in langs], np.uint64)[np.searchsorted(text_starts, starts, "right") - 1]
    pieces = np.cumsum(BREAKS[np.frombuffer(data, np.uint8)], dtype=np.int64)[starts]
    return words.mix(hashes ^ of_word), np.append(pieces[1:] == pieces[:-1], False)[: len(starts)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_keys` of all texts, a slice at a time."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            data, start = text.as_py() or b"", 0
            while start < len(data):
                cut = BREAK.search(data, start + SLICE)
                end = cut.end() if cut else len(data)
                texts.append(data[start:end])
                langs.append(lang.as_py())
                size, start = size + end - start, end
                if size >= SLICE:
                    yield _keys(texts, langs)
                    texts, langs, size = [], [], 0
    if texts:
        yield _keys(texts, langs)


def _key_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for the keys in a column ``key`` that misses none; it takes MOST_BITS at most, however many there are."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(16, (16 * keys.count()).bit_length()))
    row = slots.bit_array(keys.select(F.pmod("key", F.lit(bits)).alias("slot")), bits).first()
    sent = keys.sparkSession.sparkContext.broadcast(np.array(row.words, np.int64).view(np.uint64))

    def holds(asked: np.ndarray) -> np.ndarray:
        slot = asked & np.uint64(bits - 1)
        return (sent.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    return holds


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first >> np.uint64(1)) ^ second


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows w1, w2, ... of equal words once, with their number n."""
    same = columns[0]
    for column in columns[1:]:
        same = words.mix(same * words.FACTOR + column)
    _, at, n = np.unique(same, return_index=True, return_counts=True)
    names = [f"w{i}" for i in range(1, len(columns) + 1)]
    return pa.RecordBatch.from_arrays([*[pa.array(column[at].view(np.int64)) for column in columns], pa.array(n)], [*names, "n"])


def _grow_subtrees(suffixes: pa.Table) -> pa.Table:
    """Totals below the nodes of three or more words, for suffixes (w1, ..., n) in any order."""
    columns = [suffixes.column(f"w{i}").to_numpy() for i in range(1, DEPTH + 1)]
    order = np.lexsort(columns[::-1])
    columns, n = [column[order] for column in columns], suffixes.column("n").to_numpy()[order]
    new = np.arange(len(order)) == 0
    phrases, totals = [], []
    for depth, column in enumerate(columns, 1):
        new[1:] |= column[1:] != column[:-1]
        if depth > 2:
            nodes = np.flatnonzero(new)
            sums = np.add.reduceat(n, nodes)
            there = column[nodes] != 0
            paths = np.stack([c[nodes[there]] for c in columns[:depth]], axis=1)
            phrases.append(pa.ListArray.from_arrays(np.arange(0, paths.size + 1, depth, np.int32), paths.ravel()))
            totals.append(sums[there])
    return pa.table({"words": pa.chunked_array(phrases), "n": np.concatenate(totals)})


def count_phrases(docs: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Phrases of 2 to DEPTH words with at least ``min_count`` occurrences: words (an array of keys) and n.

    ``frequent`` has the ``key`` of each word that occurs that often.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    is_frequent = _key_filter(frequent)

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, continues in _slices(batches):
            known = is_frequent(keys)
            at = np.flatnonzero(continues[:-1] & known[:-1] & known[1:])
            yield _batch([keys[at], keys[at + 1]])

    found = texts.mapInArrow(find_pairs, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n"))
    pairs = stage(found.where(F.col("n") >= min_count), "frequent-pairs")
    is_pair = _key_filter(pairs.select(F.shiftrightunsigned("w1", 1).bitwiseXOR(F.col("w2")).alias("key")))

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, continues in _slices(batches):
            joined = np.append(continues[:-1] & is_pair(_pair_keys(keys[:-1], keys[1:])), np.zeros(DEPTH, bool))
            keys = np.append(keys, np.zeros(DEPTH, np.uint64))
            at = np.flatnonzero(joined[:-1] & joined[1:])
            columns, goes_on = [keys[at], keys[at + 1]], joined[at]
            for i in range(2, DEPTH):
                goes_on = goes_on & joined[at + i - 1]
                columns.append(np.where(goes_on, keys[at + i], np.uint64(0)))
            yield _batch(columns)

    path = ", ".join(f"w{i} long" for i in range(1, DEPTH + 1))
    suffixes = stage(texts.mapInArrow(find_suffixes, f"{path}, n long"), "suffixes")
    groups = 1 + 2 * suffixes.count() // BUDGET

    def over_budget(prefixes: DataFrame, *prefix: str) -> Column:
        full = prefixes.where(F.col("n") > BUDGET).select(slots.slot_of(*prefix).alias("slot"))
        return slots.has_bit(slots.bit_array(full).scalar(), slots.slot_of(*prefix))

    # Prefixes over the budget get another word; if that isn't enough, each task's share goes to another group.
    second = F.when(over_budget(pairs.groupBy("w1").agg(F.sum("n").alias("n")), "w1"), F.col("w2"))
    share = F.when(over_budget(pairs, "w1", "w2"), F.spark_partition_id())
    grouped = suffixes.withColumn("group", F.pmod(F.xxhash64("w1", second, share), F.lit(groups)))
    deeper = grouped.groupBy("group").applyInArrow(_grow_subtrees, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n"))
    return pairs.select(F.array("w1", "w2").alias("words"), "n").unionByName(deeper.where(F.col("n") >= min_count))


def _weakest_cuts(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each phrase with its occurrences a, those of both parts at its lowest-scoring cut (l, r), and that score."""
    k, size = F.col("k"), F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, k).alias("first"), F.slice("words", k + 1, size - k).alias("rest"))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequencies.select(F.col("words").alias(part), F.col("n").alias(n)), part)
    # Decimals, as the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _parts_of_longer(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words inside longer ones, with the most occurrences of such a longer one."""
    size = F.size("words")
    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length)),
        )
    )
    return phrases.where(size > 2).select(F.explode(inside).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, min_count: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs; A-Z count as a-z.  A
    phrase has 2 to DEPTH words of one piece and ``min_count`` occurrences (a) or more.  ``score`` is how often its parts stand
    together, in millionths: 2,000,000 a / (l + r), rounded down, at the cut with the lowest score, the first on ties.  Phrases of
    which ``percent`` or more occurrences lie in one longer phrase are left out.  ``n`` counts all words of the language.
    Equal scores are ranked by a, then by phrase in byte order.  Null and empty texts hold no words, a null language is
    ``und``, and repeated rows count again.
    """
    counts = stage(count_words(docs), "word-counts")

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = batch.column("word").cast(pa.binary()).to_pylist()
            keys = _keys(spelled, batch.column("lang").to_pylist())[0] if spelled else np.empty(0, np.uint64)
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    frequent = stage(counts.where(F.col("n") >= min_count).mapInArrow(add_keys, "lang string, word string, n long, key long"), "frequent-words")
    phrases = stage(count_phrases(docs, frequent, min_count), "phrases")
    scored = _weakest_cuts(phrases, phrases.unionByName(frequent.select(F.array("key").alias("words"), "n")))
    contained = F.col("longer").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * percent
    left = scored.join(_parts_of_longer(phrases), "words", "left").where(~F.coalesce(contained, F.lit(False)))

    spelled = left.select("words", F.posexplode("words").alias("place", "key")).join(frequent.select("key", "lang", "word"), "key")
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    texts = spelled.groupBy("words", "lang").agg(F.array_join(in_order["word"], " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.join(texts, "words").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
