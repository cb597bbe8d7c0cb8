"""Tests for tree-merge exact deduplication against a group-by-text reference."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from remitlake.llm import exact_dedup, queries, survivors
from remitlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    run_reference_sql_on_documents,
    make_documents_df,
)
from tests.support import assert_same_rows, group_by_key


def reference_dedup(rows: list[tuple], choose_id) -> list[tuple]:
    expected = []
    for text, duplicates in group_by_key(rows, lambda row: row[1] or "").items():
        ids = [doc_id for doc_id, _ in duplicates]
        keep_id = choose_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep_index = ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(ids), index == keep_index, digest)
            for index, doc_id in enumerate(ids)
        ]
    return to_sorted_tuples(expected)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_handles_edge_case_rows(odd_docs, keep, choose):
    assert to_sorted_tuples(
        find_exact_duplicates(odd_docs, keep=keep)
    ) == reference_dedup(EDGE_CASE_ROWS, choose)


@pytest.mark.parametrize("rounds_per_shuffle", [1, 4])
def test_deep_merge_tree_handles_skewed_data(spark, monkeypatch, rounds_per_shuffle):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_NODE", 50)
    rng = random.Random(2)
    rows = [
        (n, "hot" if n % 3 == 1 else f"text {rng.randrange(900)}")
        for n in range(-1_000, 2_000)
    ]
    result = find_exact_duplicates(
        make_documents_df(spark, rows, 13), rounds_per_shuffle=rounds_per_shuffle
    )
    assert to_sorted_tuples(result) == reference_dedup(rows, min)


def test_does_not_normalize_case_whitespace_or_unicode(spark):
    docs = make_documents_df(
        spark, list(enumerate(["a b", "A b", "a  b", "a b\n", "é", "é"]))
    )
    assert find_exact_duplicates(docs).filter("NOT kept").isEmpty()


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: F.lit(bytes(32)))
    result = find_exact_duplicates(make_documents_df(spark, list(enumerate("abab"))))
    assert to_sorted_tuples(result.select("doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: F.lit(bytes(32)))
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    with pytest.raises(ValueError, match="Different texts agree"):
        find_exact_duplicates(make_documents_df(spark, list(enumerate("ab"))))


@pytest.mark.parametrize("sieve_words", [1, survivors.SIEVE_WORDS])
def test_keeps_one_row_per_text_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(survivors, "SIEVE_WORDS", sieve_words)
    rows = EDGE_CASE_ROWS + [(100 + n, f"text {n % 200}") for n in range(300)]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs, keep="largest")
    assert deduped_df.columns == docs.columns
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in reference_dedup(rows, max)
        if is_kept
    ]
    assert to_sorted_tuples(
        deduped_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_lake):
    expected = run_reference_sql_on_documents(sample_lake, "identical_documents")
    assert_same_rows(queries.identical_documents(spark, sample_lake), expected)
