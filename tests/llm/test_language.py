"""Tests for language identification on synthetic languages and the sample corpus's held-out split."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitlake.llm import language, queries
from remitlake.llm.language import (
    LanguageFilters,
    drop_unknown_languages,
    identify_language,
    train_language_filters,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents_df,
    generate_prose,
)
from tests.support import read_source_rows, index_by_key, collect_rows

# Use ten synthetic languages so the language bitmask spans more than one byte.
SYLLABLES = {f"l{c}": f"{c}a {c}e {c}i o{c} u{c} {c}{c}y" for c in "bdfgжλ字rs"} | {
    "ka": "ka lo mi ne ru sa"
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_prose(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    mislabelled = (generate_prose(99, 80, SYLLABLES["lb"]), "ld")
    edge_cases = [(None, "lb"), ("", "lb"), ("zzz zzz", None), mislabelled]
    return train_language_filters(
        spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                generate_prose(500, 12, syllables).upper()
                for syllables in SYLLABLES.values()
            )
        ),
    )
    predictions = identify_language(docs, filters).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_match_rates_approximate_exact_rate_despite_false_positives():
    text = generate_prose(
        1, 20_000, " ".join(a + b for a in "bcdfghjklm" for b in "aeiou")
    )
    padded = f" {' '.join(text.lower().replace('.', ' ').replace(',', ' ').split())} ".encode()
    ngrams = [
        int.from_bytes(padded[i : i + n])
        for n in (3, 5)
        for i in range(len(padded) - n + 1)
    ]
    known_ngrams = np.array(
        [ngram for ngram in set(ngrams) if ngram % 3 == 0], np.uint64
    )
    filler = (
        np.random.default_rng(1).integers(2**50, 2**60, 1_000_000).astype(np.uint64)
    )
    language_filters = LanguageFilters.holding(
        {"sparse": known_ngrams, "crowded": np.concatenate([known_ngrams, filler])}
    )
    assert language_filters.false_positive_rates[1] > 0.3
    exact_rate = np.mean([ngram % 3 == 0 for ngram in ngrams])
    sparse_rate, dense_rate = language_filters.shares(pa.array(["", text]))[1]
    assert sparse_rate == pytest.approx(
        exact_rate, abs=0.002
    ) and dense_rate == pytest.approx(exact_rate, abs=0.03)


def test_returns_prediction_for_every_edge_case_row(odd_docs, filters):
    predictions = identify_language(odd_docs, filters)
    assert [name.lower() for name in predictions.columns].count(
        "score"
    ) == 1 and "a.b`c" in predictions.columns
    expected = [(doc_id, not (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(
        predictions.select("doc_id", F.col("lang_pred") == "und")
    ) == to_sorted_tuples(expected)
    assert predictions.filter(
        "score NOT BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_breaks_ties_by_row_count_then_language_name(spark):
    rows = [("same", "z"), ("same", "z"), ("same", "y"), ("same", "y"), ("same", "a")]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA)
    assert {
        row.lang_pred
        for row in identify_language(docs, train_language_filters(docs)).collect()
    } == {"y"}


def test_drops_non_alphabetic_and_unknown_language_texts(spark, filters):
    texts = [
        generate_prose(1, 30, SYLLABLES["ka"]),
        "12 345 !?",
        None,
        "שלום עולם, זהו משפט",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    filtered_df = drop_unknown_languages(docs, filters)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0]


def test_handles_empty_training_set_and_empty_input(no_docs, odd_docs, filters):
    empty_filters = train_language_filters(no_docs.withColumn("lang", F.lit(None)))
    assert to_sorted_tuples(
        identify_language(odd_docs, empty_filters)
        .select("lang_pred", "score")
        .distinct()
    ) == [("und", 0)]
    assert (
        drop_unknown_languages(odd_docs, empty_filters).count()
        == len(EDGE_CASE_ROWS) - 4
    )
    assert identify_language(no_docs, filters).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_filters(
            spark.createDataFrame([("a", "x"), ("b", "y")], LABELLED_SCHEMA)
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_lake):
    labels = index_by_key(read_source_rows(sample_lake, "documents"), "doc_id", "lang")
    held_out = [
        row
        for row in collect_rows(queries.document_languages(spark, sample_lake))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )
