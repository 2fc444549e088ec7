"""Sets of keys as bit arrays of a fixed size, tested inside a scan.

A set is one array of 64-bit words, however many keys it holds, so it reaches the executors
as a scalar subquery and rows are tested where they are read.  A test never misses a key of
the set; it may accept others, so what it lets through is confirmed by a join.  The point is
that only those rows, and not the whole table with its texts, are shuffled for that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def slot_of(*keys: Column | str, bits: int = BITS) -> Column:
    """The bit that stands for a key, null keys included."""
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def bit_array(slots: DataFrame, bits: int = BITS) -> DataFrame:
    """One row whose array ``words`` has the bits named in the column ``slot`` set."""
    set_words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("bits")
    )
    no_bits = slots.sparkSession.range(0, bits // 64, 1, 1).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    every_word = no_bits.unionByName(set_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    pairs = every_word.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("pairs"))
    return pairs.select(F.col("pairs.bits").alias("words"))


def has_bit(words: Column, slot: Column) -> Column:
    return F.getbit(F.get(words, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1


def _marked(ids: DataFrame, key: str) -> Column:
    return has_bit(bit_array(ids.select(slot_of(key).alias("slot"))).scalar(), slot_of(key))


def rows_with(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in ``ids``; the others are not shuffled."""
    return rows.where(_marked(ids, key)).join(ids.select(key).distinct(), key, "left_semi")


def rows_without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is not in ``ids``; rows with a null key stay."""
    marked = _marked(ids, key)
    doubtful = rows.where(marked).join(ids.select(key).distinct(), key, "left_anti")
    return rows.where(~marked).unionByName(doubtful)
