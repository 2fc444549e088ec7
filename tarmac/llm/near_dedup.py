"""Near duplicates by MinHash: an inverted join on signature coordinates, confirmed on full shingle sets.

Every document has a signature of COORDINATES minima, and two documents that agree in AGREEING of them are
compared in full.  It is posted under the first POSTED coordinates with their values.  Similar documents share
MATCHES of these, so they share one of their rarest POSTED - MATCHES + 1, and only those are posted.

The members of a long postings list are first compared with its CENTRES most connected ones only, which
joins most copies of a large group without their many pairs.  A second pass then takes the lists that still hold several
groups and merges these inside tiles of bounded size.  Pairs of members in different groups are compared there, the likeliest
first, and a pair whose groups have been merged is skipped.  So every link between two groups is found, but only links that merge
groups become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import slots, words
from tarmac.llm.batches import map_batches
from tarmac.operators.graph import connected_components
from tarmac.session import stage

COORDINATES = 128
POSTED = 32
#: At similarity 0.8 a pair agrees in fewer coordinates with a chance of about 1 in 10,000 each.
AGREEING = 85
MATCHES = 16
_FACTORS = words.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
#: Members of a postings list that all its members are compared with in the first pass.
CENTRES = 4
#: Shingles in a block of a postings list; a tile has one or two blocks.
BLOCK = 1 << 18
#: Shingles that are hashed at a time, so that long texts need little memory.
CHUNK = 1024


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Distinct shingles of ``length`` words; a shorter text is one shingle, an empty one has none."""
    hashes = words.word_hashes(text, words.NO_WHITE_SPACE)
    return np.unique(words.runs_of(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for i in range(0, len(shingles), CHUNK):
        np.minimum(least, (_FACTORS[:, None] * shingles[i : i + CHUNK]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, two checksums of the shingle set, and its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixed, signed = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), length)
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64).astype(np.int64))
                mixed.append(words.mix(shingles).sum(dtype=np.uint64).astype(np.int64))
                signed.append(_signature(shingles))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(signed, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "sum1", "sum2", "signature"]
            )

    schema = "doc_id long, n_shingles long, sum1 long, sum2 long, signature array<int>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), sign, schema)


def _post(sets: DataFrame) -> DataFrame:
    """Postings (pair, coordinate, doc_id, weight) of each document's rarest pairs, for pairs that others have too."""
    pairs = sets.select("doc_id", F.posexplode(F.slice("signature", 1, POSTED)).alias("coordinate", "value")).select(
        "doc_id", "coordinate", F.xxhash64("coordinate", "value").alias("pair")
    )
    frequencies = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    of_doc = Window.partitionBy("doc_id")
    shared = pairs.join(frequencies, "pair").withColumns(
        {
            "unshared": POSTED - F.count(F.lit(1)).over(of_doc),
            "weight": F.sum("frequency").over(of_doc),
            "rank": F.row_number().over(of_doc.orderBy("frequency", "pair")),
        }
    )
    posted = shared.where(F.col("unshared") + F.col("rank") <= POSTED - MATCHES + 1)
    return stage(posted.select("pair", "coordinate", "doc_id", "weight"), "postings")


def _centres(posted: DataFrame) -> DataFrame:
    """pair and centre: the members that share most with others are the likeliest to be similar to all the list."""
    by_weight = Window.partitionBy("pair").orderBy(F.desc("weight"), "doc_id")
    ranked = posted.withColumn("rank", F.row_number().over(by_weight)).where(F.col("rank") <= CENTRES)
    return stage(ranked.select("pair", F.col("doc_id").alias("centre")), "centres")


def _with_centres(posted: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs a < b of a member of each list and one of its centres."""
    met = posted.join(centres, "pair").where("doc_id <> centre")
    return met.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))


def _similarity_reaches(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * shared >= percent * (len(first) + len(second) - shared)


def _links_in_tile(members: pa.StructArray, coordinate: int, percent: int) -> Iterator[tuple[int, int]]:
    """Similar members a < b, each of which merges two groups of the tile."""
    ids, groups, blocks, posted, signed, packed = members.flatten()
    ids, label, blocks, posted = ids.to_numpy(), groups.to_numpy().copy(), blocks.to_numpy(), posted.to_numpy()
    signed = signed.flatten().to_numpy().reshape(len(ids), -1)
    posted = (posted[:, None] >> np.arange(POSTED)) & 1 == 1
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed]
    sizes = np.array([len(x) for x in sets])
    two_blocks = blocks.min() < blocks.max()
    for i in range(len(ids) - 1):
        others = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        if two_blocks:  # pairs within a block have a tile of their own
            others = others[blocks[others] != blocks[i]]
        alike = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        same = signed[others] == signed[i]
        agreeing = np.count_nonzero(same, axis=1)
        # Two documents may meet in many lists, of which the first one compares them.
        first = (same[:, :POSTED] & posted[others] & posted[i]).argmax(axis=1) == coordinate
        likely = alike & first & (agreeing >= AGREEING)
        for j in others[likely][np.argsort(-agreeing[likely], kind="stable")]:
            if label[i] != label[j] and _similarity_reaches(sets[i], sets[j], percent):
                label[label == label[j]] = label[i]
                yield min(ids[i], ids[j]), max(ids[i], ids[j])


def _between_groups(posted: DataFrame, centres: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) that merge groups, between members of the same list that are not its centres."""
    beyond = posted.join(centres.withColumnRenamed("centre", "doc_id"), ["pair", "doc_id"], "left_anti")
    beyond = beyond.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(sets.select("doc_id", "n_shingles"), "doc_id")
    beyond = stage(beyond.select("pair", "coordinate", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")), "grouped-postings")
    lists = beyond.groupBy("pair").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.sum("n_shingles").alias("shingles"))
    mixed = lists.where("least < most").select("pair", F.ceil(F.col("shingles") / BLOCK).cast("int").alias("blocks"))
    mixed = stage(beyond.join(mixed, "pair").drop("n_shingles"), "mixed-postings")

    ids = mixed.select("doc_id").distinct()
    coordinates = posted.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("coordinate"))).alias("posted")
    )
    full = _shingle_sets(docs, ids, length).join(sets.select("doc_id", "signature"), "doc_id").join(coordinates, "doc_id")
    # A block meets itself and every other one.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    in_tiles = mixed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = F.struct("doc_id", "group", "block", "posted", "signature", "shingles")
    tile = ["pair", "coordinate", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    tiles = in_tiles.join(full, "doc_id").groupBy(*tile).agg(F.collect_list(member).alias("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for coordinate, members in zip(batch.column("coordinate"), batch.column("members")):
                found = list(_links_in_tile(members.values, coordinate.as_py(), percent))
                yield pa.RecordBatch.from_arrays([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    return stage(map_batches(tiles.select("coordinate", "members"), link, "a long, b long"), "links-between-groups")


def _shingle_sets(docs: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """doc_id and shingles, the packed set, of the documents in ``ids``."""

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([shingle_set(text.as_py(), length).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "shingles"])

    texts = slots.rows_with(docs.select(F.col("doc_id").cast("long"), "text"), ids)
    return stage(map_batches(texts, collect_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that agree in enough coordinates and whose full sets are similar."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "signature")]).withColumnRenamed(f"doc_id_{side}", side), side)
    agreeing = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    alike = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
    likely = stage(pairs.where(alike & (agreeing >= AGREEING)).select("a", "b"), "likely-pairs")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = zip(batch.column("shingles_a"), batch.column("shingles_b"))
            keep = [_similarity_reaches(*[np.frombuffer(x.as_buffer(), np.uint64) for x in pair], percent) for pair in packed]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = _shingle_sets(docs, ids, length)
    for side in "ab":
        likely = likely.join(full.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return stage(map_batches(likely.select("a", "b", "shingles_a", "shingles_b"), confirm, "a long, b long"), "similar-pairs")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more between their shingle sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept, a row for each
    row of ``docs``.  Shingles are runs of ``length`` words between white space, with A-Z in lower
    case; a shorter text is a single shingle.  Null and empty texts, and texts of white space, are
    linked with nothing.  Rows that repeat a doc_id fall into one group.  ``percent`` is 80 or more, as less similar
    documents may share no posting.
    """
    if percent < 80:
        raise ValueError("signatures find documents from a similarity of 80 percent on")
    signed = stage(signatures(docs, length), "signatures")
    filled = signed.where("n_shingles > 0")
    same_set = ["n_shingles", "sum1", "sum2"]
    classes = filled.groupBy(*same_set).agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    sets = stage(classes.select(*same_set, "first.*"), "distinct-sets")

    posted = _post(sets)
    centres = _centres(posted)
    links = _similar(_with_centres(posted, centres), sets, docs, length, percent)
    more = _between_groups(posted, centres, connected_components(links), sets, docs, length, percent)
    joined = connected_components(links.unionByName(more))

    of_set = sets.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    of_set = of_set.select(*same_set, F.coalesce("component", "doc_id").alias("component_id"))
    grouped = filled.join(of_set, same_set).select("doc_id", "n_shingles", "component_id")
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
