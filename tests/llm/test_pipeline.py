"""Tests for the pipeline on a synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remitlake.session import stage_as_parquet
from tests.llm.corpus import library_ids, generate_prose
from tests.support import index_by_key

CLEAN_DOCS = {n: generate_prose(n, 80) for n in range(20)} | {
    20: generate_prose(20, 20_000)
}
DIRTY_DOCS = {
    30: "1234 5678 " * 30,
    31: " | ".join(generate_prose(31, 50).split()),
    32: f"{CLEAN_DOCS[1]}\nAll rights reserved.",
    33: CLEAN_DOCS[20].replace("ka ", "edited ", 1),
}


@pytest.fixture
def corpus(tmp_path) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": "web",
            "n_chars": len(text),
        }
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_document(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_ids = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage_as_parquet(step(spark, docs, corpus))
        assert (
            filtered_df.dtypes == docs.dtypes
            and filtered_df.filter("n_chars != length(text)").isEmpty()
        )
        docs, dropped_ids[name] = (
            filtered_df,
            index_by_key(docs, "doc_id").keys()
            - index_by_key(filtered_df, "doc_id").keys(),
        )
    # After cleaning, document 32 is an exact duplicate of document 1.
    assert list(dropped_ids.values()) == [{30}, {31}, {1}, {33}]


def test_run_packs_all_tokens_of_retained_documents(spark, corpus, word_tokenizer):
    token_counts = (
        corpus_pipeline.run(spark, corpus)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("ids"))
    )
    expected = {
        32 if doc_id == 1 else doc_id: len(library_ids(word_tokenizer, text)) + 1
        for doc_id, text in CLEAN_DOCS.items()
    }
    assert index_by_key(token_counts, "doc_id", "ids") == expected


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, odd_docs, name, step):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") > 4, "xx"))
    result = step(spark, docs, "unused")
    assert result.count() > 0 and (name == "packing" or result.columns == docs.columns)
    assert step(spark, docs.limit(0), "unused").collect() == []
