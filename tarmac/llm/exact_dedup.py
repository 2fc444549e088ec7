"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import slots
from tarmac.session import stage

#: Characters of the prefix that is compared before whole texts are.
PREFIX = 64
WHITE_SPACE = " \n\t\r\x0b\f"


def without_white_space(text: Column | str) -> Column:
    """The text with every ASCII white-space character deleted; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Group documents whose texts differ in white space at most, and choose one to keep.

    A first scan counts documents by text length and prefix hash.  Only documents that share
    both with another one have their whole text hashed, in a second scan; those hashes
    are all that is shuffled.  ``hash_all`` hashes the other texts too, for callers that want
    every ``digest``.

    Returns a row per document: doc_id, keep_id, group_size, kept, digest (SHA-256, or null).
    The longest original text of a group stays, then the smallest doc_id.  Null texts count as
    empty, and all empty texts are one group.  Rows that repeat a doc_id count as members of
    the group, and each of them is kept if that id is.
    """
    squeezed = without_white_space("text")
    outline = [F.octet_length(squeezed), F.xxhash64(F.substring(squeezed, 1, PREFIX))]
    shared = docs.groupBy(slots.slot_of(*outline).alias("slot")).count().where("count > 1")
    suspect = slots.has_bit(slots.bit_array(shared).scalar(), slots.slot_of(*outline))
    hashed = docs.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), suspect.alias("suspect"), squeezed.alias("squeezed")
    ).select(
        "doc_id",
        "chars",
        "suspect",
        (F.sha2("squeezed", 256) if hash_all else F.when(F.col("suspect"), F.sha2("squeezed", 256))).alias("digest"),
    )
    hashed = stage(hashed, "text-digests")
    suspects = hashed.where("suspect")
    groups = (
        suspects.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("chars"), "doc_id")).alias("best"))
        .select("digest", "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    alone = hashed.where("NOT suspect").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return suspects.join(groups, "digest").select(*columns).unionByName(alone.select(*columns))
