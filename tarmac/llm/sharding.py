"""Shards of near equal size by histogram sort: splitters are found by counting, rows move once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stage

#: Sort keys are below this; each counting pass cuts an open key range into FANOUT cells.
KEY_END = 1 << 63
FANOUT = 1 << 9
#: Blocks in which the rows of a shard are numbered, each by its own task.
BLOCKS = 1 << 9


def sort_key() -> Column:
    """Text checksum, then a hash of the id: equal texts are neighbours, but none shares a key with many rows."""
    return F.call_function("shiftleft", F.crc32(F.coalesce("text", F.lit(""))), F.lit(31)).bitwiseOR(
        F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1))
    )


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which the sorted rows of ``sizes`` (key, size) are cut into ``shards`` of equal size.

    Every pass counts the exact bytes in the cells of all key ranges that still hold a splitter,
    and goes on in the cell where the target lies.  It ends when that cell is lighter than
    ``tolerance`` of a shard or holds a single key, which it reaches after seven passes at most.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = {i: total * i / shards for i in range(1, shards)}
    ranges = {i: (0, KEY_END, 0) for i in targets}  # from, to, bytes before
    found: dict[int, int] = {}
    while ranges:
        spans = sorted({(low, high) for low, high, _ in ranges.values()})
        cell = F.lit(None).cast("struct<low:long,cell:long>")
        for low, high in spans:
            width = -(-(high - low) // FANOUT)
            inside = (F.col("key") >= low) & (F.col("key") <= high - 1)
            place = F.expr(f"(key - {low}L) div {width}L")
            cell = F.when(inside, F.struct(F.lit(low).cast("long").alias("low"), place.alias("cell"))).otherwise(cell)
        counts = sizes.select(cell.alias("at"), "size").where("at IS NOT NULL").groupBy("at").agg(F.sum("size"))
        held: dict[int, list[tuple[int, int]]] = {low: [] for low, _ in spans}
        for at, size in counts.collect():  # at most FANOUT cells for each splitter
            held[at.low].append((at.cell, size))
        for i, (low, high, before) in list(ranges.items()):
            width = -(-(high - low) // FANOUT)
            start, end, size = low, high, 0
            for number, size in sorted(held[low]):
                start, end = low + number * width, min(high, low + (number + 1) * width)
                if before + size >= targets[i]:
                    break
                before += size
            if size <= tolerance * total / shards or end - start <= 1:
                found[i] = start if targets[i] - before <= before + size - targets[i] else end
                del ranges[i]
            else:
                ranges[i] = (start, end, before)
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add size, text_crc32, shard and slot to documents, so that all shards have near equal bytes.

    ``size`` is the UTF-8 length of the text (0 if null) plus 1.  Shards differ from an equal share
    by ``tolerance`` or by the document that lies on a border, whichever is more.  Equal texts are
    neighbours, so a group of copies is cut only where a border falls into it.  ``slot`` numbers
    the rows of a shard from 0 without gaps.  An empty table gives an empty result, and
    columns of ``docs`` named like the added ones are replaced.
    """
    rows = docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
            "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
            "sort_key": sort_key(),
        }
    )
    sizes = stage(rows.select(F.col("sort_key").alias("key"), "size"), "shard-sizes")
    splitters = find_splitters(sizes, shards, tolerance)

    def shard_of(key: str) -> Column:
        return sum([(F.col(key) > s - 1).cast("int") for s in splitters], F.lit(0))

    def block_of(key: str) -> Column:
        return F.col(key).bitwiseAND(F.lit(BLOCKS - 1))

    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        sizes.groupBy(shard_of("key").alias("shard"), block_of("key").alias("block"))
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("rows_before"))
    )
    in_block = Window.partitionBy("shard", "block").orderBy("sort_key", "doc_id")
    placed = rows.withColumns({"shard": shard_of("sort_key"), "block": block_of("sort_key")})
    numbered = placed.withColumn("row_in_block", F.row_number().over(in_block) - 1)
    # At most shards * BLOCKS rows.
    return (
        numbered.join(F.broadcast(blocks), ["shard", "block"])
        .withColumn("slot", F.col("rows_before") + F.col("row_in_block"))
        .drop("block", "rows_before", "row_in_block", "sort_key")
    )
