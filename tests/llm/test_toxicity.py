"""Tests for the toxicity classifier chain, using synthetic text with invented words as toxic terms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake.llm import queries, toxicity
from remitlake.llm.toxicity import (
    sample_labelled_documents,
    score_toxicity,
    train_classifier_chain,
    with_seeded_categories,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents_df,
    generate_prose,
)
from tests.support import read_source_rows, index_by_key, get_query_plan

CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_df(spark, seeds):
    rows = []
    for seed in seeds:
        insult, threat = seed % 5 == 0, seed % 7 == 0
        toxic_terms = ["Zork,", "grue!", "SNARK"][
            seed % 3
        ] * insult + " smitex" * threat
        rows.append(
            (
                f"{generate_prose(seed, 30)} {toxic_terms}",
                int(insult),
                int(threat),
                int(insult or threat),
            )
        )
    return spark.createDataFrame(rows, "text string, insult int, threat int, toxic int")


@pytest.fixture(scope="module")
def chain(spark):
    training_df = make_labelled_df(spark, range(400))
    nulls_df = spark.createDataFrame(
        [(None, 0, 0, 0), ("zork", None, None, None)], training_df.schema
    )
    return train_classifier_chain(training_df.union(nulls_df), CATEGORIES)


def test_predicts_all_categories_on_holdout_set(spark, chain):
    holdout_df = make_labelled_df(spark, range(400, 700))
    assert to_sorted_tuples(
        score_toxicity(holdout_df, chain).select(holdout_df.columns)
    ) == to_sorted_tuples(
        holdout_df.select("text", *[F.col(name) == 1 for name in CATEGORIES])
    )


def test_last_classifier_uses_earlier_predictions(chain):
    assert [len(model.earlier_weights) for model in chain] == [0, 1, 2]
    assert min(chain[-1].earlier_weights) > 1


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls = []

    def fake_fit(features, labels, _):
        """Predict probability 1 for the training rows and 0 for all others."""
        fit_calls.append((features, ~np.isnan(labels)))
        return [0.0] * len(features), fit_calls[-1][1].astype(float)

    monkeypatch.setattr(toxicity, "_fit", fake_fit)
    train_classifier_chain(
        make_labelled_df(spark, range(60)), ["insult", "toxic"], folds=3, max_rows=50
    )
    full_mask, *fold_masks, last_mask = [train_mask for _, train_mask in fit_calls]
    assert (
        full_mask.sum() == last_mask.sum() == 50
        and sum(fold_masks).tolist() == [2] * 50
    )
    _, earlier_probabilities = fit_calls[-1][0][1]
    assert earlier_probabilities.tolist() == [0] * 50


def test_fit_satisfies_l1_optimality_conditions():
    rng = np.random.default_rng(3)
    matrix = np.column_stack([np.ones(500), rng.random((500, 12)) < 0.2])
    labels = (matrix[:, 1:4] @ [2, -1, 3] + rng.logistic(size=500) > 1).astype(float)
    weights, probabilities = toxicity._fit(
        [(slice(None), column) for column in matrix.T], labels, 5.0
    )
    gradient = (labels - probabilities) @ matrix
    signs = np.sign([0, *weights[1:]])
    assert (
        3 <= np.count_nonzero(signs) < 12
        and abs(gradient).max() < 5.001
        and abs(gradient[0]) < 0.001
    )
    assert gradient[signs != 0] == pytest.approx(5 * signs[signs != 0], abs=0.001)


def test_near_duplicates_do_not_skew_feature_selection(spark):
    base_df = make_labelled_df(spark, range(150))
    near_duplicates = [
        (f"{generate_prose(1_000, 200)} smitex copy{'x' * i}", 0, 1, 1)
        for i in range(100)
    ]
    [model] = train_classifier_chain(
        base_df.union(spark.createDataFrame(near_duplicates, base_df.schema)),
        ["toxic"],
        max_words=4,
    )
    assert model.word_weights.keys() == {"zork", "grue", "snark", "smitex"}


def test_flags_unseen_inflections_but_not_isolated_stems(spark):
    def generate_inflections(seed: int) -> str:
        return " ".join(
            "zorkel" + word.lower()
            for word in generate_prose(seed, 3, "px qy wz jh xk").split()
        )

    rows = [
        (
            f"{generate_prose(seed, 40)} {generate_inflections(seed) * (seed < 8)}",
            int(seed < 8),
        )
        for seed in range(100)
    ]
    chain = train_classifier_chain(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    texts = [
        (1, f"{generate_prose(200, 40)} Zorkelung zorkelest"),
        (2, f"{generate_prose(201, 40)} zorkelung"),
        (3, f"{generate_prose(202, 2_000)} Zorkelung zorkelest"),
        (4, f"Zorkelung {generate_prose(202, 2_000)} zorkelest"),
    ]
    flags = index_by_key(
        score_toxicity(make_documents_df(spark, texts), chain).select(
            "doc_id", "toxic"
        ),
        "doc_id",
        "toxic",
    )
    assert flags == {1: True, 2: False, 3: True, 4: False}


def test_flags_inflected_passage_at_any_position_in_long_text(spark):
    # Synthetic toxic terms that resemble German, French and Spanish.
    roots = ["Grölzig", "zébrâch", "ñorgaz"]
    toxic_phrases = [
        f"{root}{suffix} {root}{suffix}s" for root in roots for suffix in "aeiouy"
    ]
    rows = [
        (f"{generate_prose(seed, 40)} {words}", int(bool(words)))
        for seed, words in enumerate(toxic_phrases + [""] * 100)
    ]
    chain = train_classifier_chain(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    texts = [
        (
            doc_id,
            f"{generate_prose(300, before)} {root}ten {generate_prose(301, 50)} {root}ment {generate_prose(302, after)}",
        )
        for doc_id, root in enumerate(roots)
        for before, after in [(1, 1), (1, 2_000), (2_000, 1), (9_975, 10_000)]
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), chain)
    assert to_sorted_tuples(scored_df.select("doc_id", "toxic")) == to_sorted_tuples(
        [(doc_id, True) for doc_id, _ in texts]
    )


def test_stem_must_repeat_within_100_words_regardless_of_word_length(spark):
    chain = [toxicity.CategoryModel("toxic", -5.0, {"zorke-": 10.0}, [])]
    texts = [
        (1, f"zorkelung {'a ' * 98} zorkelest"),
        (2, f"zorkelung {'a ' * 99} zorkelest"),
        (
            3,
            f"zorkelung {generate_prose(1, 500)} zorkelest {generate_prose(2, 98)} zorkelest {generate_prose(3, 500)} zorkelung",
        ),
        (4, f"zorkelung {generate_prose(4, 99)} " * 30),
        (5, "zorke zorke zorkelung"),
    ]
    flags = index_by_key(
        score_toxicity(make_documents_df(spark, texts), chain).select(
            "doc_id", "toxic"
        ),
        "doc_id",
        "toxic",
    )
    assert flags == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_flags_toxic_word_at_end_of_long_text_but_not_edge_case_rows(
    spark, chain, no_docs
):
    scored_df = score_toxicity(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (99, generate_prose(1, 100_000) + " zork")]
        ),
        chain,
    )
    assert to_sorted_tuples(scored_df.select("doc_id", "toxic")) == to_sorted_tuples(
        [*((n, False) for n, _ in EDGE_CASE_ROWS), (99, True)]
    )
    assert (
        "Python" not in get_query_plan(scored_df)
        and score_toxicity(no_docs, chain).collect() == []
    )


@pytest.mark.parametrize(
    "seeds, flagged", [([], False), ([1, 2, 3], False), ([0, 35, 70], True)]
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, odd_docs, seeds, flagged
):
    constant_chain = train_classifier_chain(make_labelled_df(spark, seeds), CATEGORIES)
    assert to_sorted_tuples(
        score_toxicity(odd_docs, constant_chain).select("toxic").distinct()
    ) == [(flagged,)]


def test_sample_deduplicates_documents_and_respects_max_rows(spark, odd_docs):
    rows = [(5, 0), (5, 1), (7, 0), (1, 1), (4, None), (None, 1), (404, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    expected = [
        (1, generate_prose(5, 60)),
        (0, max(generate_prose(7, 40), generate_prose(8, 40))),
        (1, ""),
    ]
    assert to_sorted_tuples(
        sample_labelled_documents(odd_docs, labels_df, ["toxic"])
    ) == to_sorted_tuples(expected)
    assert (
        sample_labelled_documents(odd_docs, labels_df, ["toxic"], max_rows=2).count()
        <= 2
    )


def test_seed_words_categorize_only_toxic_texts(spark):
    rows = [("You IDIOT.", 1), ("take out the trash", 0), ("zork", 1), ("idiot", None)]
    categorized_df = with_seeded_categories(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    assert [row[2:] for row in categorized_df.collect()] == [
        (1, 0),
        (0, 0),
        (None, None),
        (None, None),
    ]


def test_classifies_unlabelled_sample_documents_accurately(spark, sample_lake):
    flags = index_by_key(
        queries.document_toxicity(spark, sample_lake), "doc_id", "toxic"
    )
    labels = index_by_key(read_source_rows(sample_lake, "labels"), "doc_id")
    toxic_terms = {word for words in toxicity.CATEGORY_SEEDS.values() for word in words}
    english_docs = [
        row for row in read_source_rows(sample_lake, "documents") if row["lang"] == "en"
    ]
    ground_truth = {
        row["doc_id"]: bool(toxic_terms & set(row["text"].split()))
        for row in english_docs
    }
    correct = [
        flags[doc_id] == toxic
        for doc_id, toxic in ground_truth.items()
        if doc_id not in labels
    ]
    assert sum(correct) > 0.96 * len(correct)
