"""Spelling variants: words that differ by one added, left out or replaced character.

Words are compared in tiles.  A tile is a place range with words of two neighbouring lengths that agree before and after
it, so it holds all pairs whose difference lies in that range.  Tiles of too many words are refined to shorter ranges.  In a
tile, padded matrices of code points give the common prefix and suffix of many pairs at once; two words are near if those
reach the longer length less one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import slots
from tarmac.llm.words import lower_ascii
from tarmac.session import stage

#: Words in a tile, above which it is refined, and the number of ranges that it is then cut into.
TILE = 128
PARTS = 4
#: Code points in a matrix.
MATRIX = 1 << 20
KEY = ["shorter", "low", "high", "around"]


def document_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """doc_id and word of every run of at least ``min_length`` Latin letters (up to U+00FF) in whole texts, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii("word"))


def _refine(rows: DataFrame) -> DataFrame:
    """Each word under every part of its range of places, with what must agree ``around`` the part."""
    step = F.ceil((F.col("high") - F.col("low")) / PARTS).cast("int")
    parts = rows.select("word", "n", "shorter", "high", step.alias("step"), F.explode(F.sequence("low", F.col("high") - 1, step)).alias("low"))
    parts = parts.withColumn("high", F.least(F.col("low") + F.col("step"), "high"))
    after = F.greatest(F.col("shorter") - F.col("high"), F.lit(0))
    # No word holds a space.
    around = F.concat(F.left("word", F.col("low")), F.lit(" "), F.right("word", after))
    return parts.select("word", "n", "shorter", "low", "high", around.alias("around"))


def _tiles(words: DataFrame) -> DataFrame:
    """Tiles of words (word, n), as shorter, low, high and members; every pair of near words is in exactly one range of one tile."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    rows = _refine(whole.withColumns({"low": F.lit(0), "high": F.col("shorter") + 1}))
    tiles = []
    while True:
        # A range of one place needs no limit: words there differ in two characters at most.
        several = F.col("high") - F.col("low") > 1
        full = rows.where(several).groupBy(*KEY).count().where(F.col("count") > TILE)
        # Tiles that share a bit with a full one are refined as well, which does no harm.
        marked = several & slots.has_bit(slots.bit_array(full.select(slots.slot_of(*KEY).alias("slot"))).scalar(), slots.slot_of(*KEY))
        tiles.append(rows.where(~marked).groupBy(*KEY).agg(F.collect_list(F.struct("word", "n")).alias("members")).where(F.size("members") > 1))
        rows = stage(_refine(rows.where(marked)), "spelling-tiles")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, tiles).select("shorter", "low", "high", "members")


def _near_in(words: np.ndarray, counts: np.ndarray, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of near words, and index of the most frequent one or -1, of each of ``words``.

    ``tiles`` has the end of the word's tile, the shorter length, and the range of places, in four rows.
    """
    n, width = len(words), words.dtype.itemsize // 4
    ends, shorter, low, high = tiles
    left = words.view(np.uint32).reshape(n, width)
    lengths = np.count_nonzero(left, axis=1)
    places = lengths[:, None] - 1 - np.arange(width)
    right = np.where(places >= 0, np.take_along_axis(left, np.maximum(places, 0), axis=1), 0)
    by_rank = np.lexsort((words, -counts))
    rank = np.empty(n, np.int64)
    rank[by_rank] = np.arange(n)
    near, best = np.zeros(n, np.int64), np.full(n, n)
    first = np.arange(n)
    for distance in range(1, n):
        first = first[first + distance < ends[first]]
        if not len(first):
            break
        second = first + distance
        # Words of a tile are distinct, so each pair differs before the padding of both begins.
        prefix = (left[first] != left[second]).argmax(axis=1)
        suffix = (right[first] != right[second]).argmax(axis=1)
        one_edit = prefix + suffix >= np.maximum(lengths[first], lengths[second]) - 1
        # Two words of the longer length meet in another tile, and so do those that differ outside the range.
        here = (np.minimum(lengths[first], lengths[second]) == shorter[first]) & (low[first] <= prefix) & (prefix < high[first])
        a, b = first[one_edit & here], second[one_edit & here]
        for one, other in ((a, b), (b, a)):
            np.add.at(near, one, 1)
            np.minimum.at(best, one, rank[other])
    return near, np.append(by_rank, -1)[best]


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, near, best_n and best of the words that have near ones in a tile."""

    def compare(words: list[str], counts: list[int], tiles: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        spelled, n = np.array(words), np.array(counts)
        near, best = _near_in(spelled, n, np.array(tiles).T)
        kept = np.flatnonzero(near)
        columns = [spelled[kept], near[kept], n[best[kept]], spelled[best[kept]]]
        return pa.RecordBatch.from_arrays([pa.array(column.tolist(), kind) for column, kind in zip(columns, kinds)], names)

    names, kinds = ["word", "near", "best_n", "best"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
    words, counts, tiles, width = [], [], [], 0
    for batch in batches:
        for shorter, low, high, members in zip(*[batch.column(c) for c in ("shorter", "low", "high", "members")]):
            spelled, n = (column.to_pylist() for column in members.values.flatten())
            wider = max(width, shorter.as_py() + 1)
            if words and (len(words) + len(spelled)) * wider > MATRIX:
                yield compare(words, counts, tiles)
                words, counts, tiles, wider = [], [], [], shorter.as_py() + 1
            width = wider
            words += spelled
            counts += n
            tiles += [(len(words), shorter.as_py(), low.as_py(), high.as_py())] * len(spelled)
    if words:
        yield compare(words, counts, tiles)


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last word on the way from each word (word, form) from form to form.

    Each pass doubles the steps that are taken at once; forms grow in frequency, so there are no circles.
    """
    roots = stage(forms.withColumnRenamed("form", "root"), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stage(moved, "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spellings of words: word, form, root, n, n_near and form_n for each distinct word.

    ``words`` has a row for each occurrence of a ``word``.  Words of fewer than ``min_length`` code points or
    ``min_count`` occurrences (n) are left out, and so are nulls.  Two words are near if they differ by one added, left out or
    replaced code point; n_near counts those.  A word's form is its near word of largest n, the first in code-point order on
    ties, if that is at least ``ratio`` (2 or more) times as frequent; else it is null.  Following forms gives the root.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stage(counted.where(F.col("n") >= min_count), "word-counts")
    met = _tiles(counted).mapInArrow(_compare_tiles, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("form")))
    near = met.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = stage(
        counted.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
