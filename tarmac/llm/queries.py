"""Named jobs ``(spark, data_dir) -> DataFrame`` over the tables documents, pages and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    near_dedup,
    packing,
    pii,
    secret_scan,
    sharding,
    url_filter,
    warc,
)
from tarmac.session import new_folder, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether the document stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), hash_all=True)
    return found.withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with every document's place in its shard."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with other values in it."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def count_where(structs: str, field: str, value: str | int) -> Column:
    """How many entries of an array of structs have ``value`` in a field."""
    return F.size(F.filter(structs, lambda entry: entry[field] == value)).cast("long")


BASE_KINDS = ["email", "ip", "card", "phone"]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds, and where."""
    docs = read_table(spark, data_dir, "documents")
    order = F.array_position(F.array(*[F.lit(kind.name) for kind in pii.KINDS]), F.col("kind"))
    spans = pii.find_personal_data(docs).select(
        "doc_id", F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("span")).alias("at")
    )
    found = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("at"))
    every = docs.select("doc_id").join(found, "doc_id", "left")
    every = every.withColumn("at", F.coalesce("at", F.expr("filter(array(struct(0L AS order, 0L AS start, '' AS span)), x -> false)")))
    base = F.filter("at", lambda x: x["order"] <= len(BASE_KINDS))
    counts = [count_where("at", "order", n).alias(f"n_{kind}") for n, kind in enumerate(BASE_KINDS, 1)]
    return every.select(
        "doc_id", *counts, F.sha2(F.array_join(base["span"], ","), 256).alias("base_sha256"), F.array_join("at.span", ",").alias("spans")
    )


URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
#: Parts of host names that mark advertising and adult sites.
BLOCKED_HOST_WORDS = ["adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx"]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), length=4, percent=80)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licenses it names, where its first and last plain phrase stands, and a score."""
    docs = read_table(spark, data_dir, "documents")
    phrase = F.col("template").isin([template.text for template in licenses.PHRASES])
    labels = F.array_join(F.array_sort(F.collect_set("label")), ",")
    found = (
        licenses.find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
            labels.alias("labels"),
            F.max("score").alias("score"),
        )
    )
    return licenses.count_words(docs).join(found, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read those back, and tell how each page was recorded."""
    folder = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    captures = warc.assemble_captures(stage(warc.read_records(spark, folder, with_payload=False), "warc-records"))

    def field(name: str) -> Column:
        return F.regexp_extract("metadata.fields", rf"(?m)^{name}: (-?[0-9]+)", 1).cast("long")

    return captures.select(
        field("page-id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", field("first-page-id")).alias("refers_to"),
    )


def held_out() -> Column:
    """Documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of length 2048, a row for each piece of a document."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


SECRET_KINDS = ["assign", "access", "hex"]


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds, and where."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [count_where("secrets", "kind", kind).alias(f"n_{kind}") for kind in SECRET_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(SECRET_KINDS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
