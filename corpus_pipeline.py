"""From raw documents to packed token sequences for language-model training.

Each stage takes the documents that its predecessor kept.  All but the last return them with
their columns as they are; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, exact_dedup, language_id, near_dedup, packing, queries, slots
from tarmac.session import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that ``lang`` names, and those without a letter.

    If no document names its language, none can be told apart and all stay.
    """
    model = language_id.train(docs)
    if model is None:
        return docs
    found = language_id.identify(docs, model)
    return slots.rows_without(docs, stage(found.where("NOT accepted").select("doc_id"), "unknown-languages"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts that differ in white space at most."""
    found = exact_dedup.exact_duplicates(docs)
    return slots.rows_without(docs, stage(found.where("NOT kept").select("doc_id"), "exact-duplicates"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles."""
    found = near_dedup.near_duplicates(docs, length=5, percent=80)
    return slots.rows_without(docs, stage(found.where("NOT kept").select("doc_id"), "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question of the table ``benchmark``."""
    leaks = decontamination.find_leaks(docs, queries.read_table(spark, data_dir, "benchmark"))
    return slots.rows_without(docs, stage(leaks.select("doc_id").distinct(), "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of length 2048, a row for each piece of a document."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result of each is written before the next reads it."""
    docs = queries.read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
