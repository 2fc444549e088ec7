"""Language identification on held-out documents, and all jobs on odd and empty tables."""

import inspect
import os

import pytest

import corpus_pipeline
from tarmac.llm import language_id, queries
from tarmac.session import new_folder

from .rows import BENCHMARK, ODD_TEXTS, PAGES, SCHEMA, documents, sentence

JOBS = [f for name, f in vars(queries).items() if inspect.isfunction(f) and list(inspect.signature(f).parameters) == ["spark", "data_dir"]]


def test_languages_of_held_out_documents(spark, sf01):
    docs = queries.read_table(spark, sf01, "documents")
    found = queries.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert sum(r.accepted for r in found) >= 0.99 * len(found)


def test_texts_in_an_unknown_language_are_rejected(spark, sf01):
    docs = queries.read_table(spark, sf01, "documents").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    for unknown in ("de", "en", "es", "fr"):
        known = docs.where(docs.lang != unknown)
        model = language_id.train(known.where(~queries.held_out()))
        judged = language_id.identify(docs.where(queries.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
        accepted = {lang: [r.accepted for r in judged if (r.lang == unknown) == lang] for lang in (True, False)}
        assert sum(accepted[True]) <= 0.1 * len(accepted[True]), unknown
        assert sum(accepted[False]) >= 0.97 * len(accepted[False]), unknown


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, [sentence(1), None, "12"])
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 3


def test_texts_without_letters_have_no_language(spark, sf01):
    model = language_id.train(queries.read_table(spark, sf01, "documents"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ²!"), (4, "é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] != "und"


def _tables(spark, texts):
    folder = new_folder(spark, "test-tables")
    docs = [(i, text, "xx" if i % 3 else None, None, None) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], PAGES).write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(list(enumerate(texts)), BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("texts", [[], [*ODD_TEXTS, *ODD_TEXTS]], ids=["empty", "odd"])
def test_jobs_take_empty_and_odd_tables(spark, texts):
    folder = _tables(spark, texts)
    for job in JOBS:
        rows = job(spark, folder).count()
        if job not in (queries.leaked_benchmark_items, queries.packed_sequences, queries.phrases_by_language):
            assert rows == len(texts), job.__name__
    assert corpus_pipeline.run(spark, folder).count() >= 0


def test_pipeline_keeps_clean_documents(spark):
    question = sentence(100, 40)
    clean = [sentence(i) for i in range(8)]
    near = clean[1].split()
    near[30] = "other"
    folder = _tables(spark, [])
    texts = [*clean, clean[0].replace(" ", "  "), " ".join(near), f"{sentence(50)} {question}", "12 34", None]
    spark.createDataFrame([(i, t, "xx", None, None) for i, t in enumerate(texts)], SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(0, question)], BENCHMARK).write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert left == {8, *range(1, 8)}
