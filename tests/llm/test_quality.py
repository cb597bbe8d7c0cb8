"""Tests for quality metrics against a pure Python reference, and for line rules on synthetic documents."""

import random
import re
from collections import Counter

import pytest

from remitlake.llm import queries
from remitlake.llm.quality import LINE_RULES, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    to_sorted_tuples,
    make_documents_df,
    generate_prose,
)
from tests.support import read_source_rows, index_by_key, get_query_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ARTICLE = f"{generate_prose(1, 60)}\n\n{generate_prose(2, 60)}"

LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Back to top »": "navigation",
    "© 2024 Example Ltd.": "boilerplate",
    "All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "A heading without a sentence": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today***.": "punctuation",
    "No.": None,
    'She said: "Stop!"': None,
    "これは文です。": None,
    "It rained. Write to jo@mail.example": None,
    "Either a | b holds, or neither does.": None,
    f"The privacy policy was discussed. {generate_prose(3, 50)}": None,
    " \r": None,
}


def reference_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(4)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "#\n"], [9, 3, 1], k=n % 70))
        for n in range(400)
    ]
    numbered = [" ".join(map(str, range(count))) for count in (19, 20, 21)]
    borderline = [f"{'w ' * 9}{numbered[2]}", f"{'w ' * 9}{numbered[1]}"]
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            repetitive + numbered + borderline + generate_edge_case_texts(300, 60)
        )
    )
    metrics_df = evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_sorted_tuples(metrics_df) == to_sorted_tuples(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def judged_lines(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"{ARTICLE}\n{line}") for doc_id, line in enumerate(LINES)]
    )
    return dict(zip(LINES, evaluate_quality(docs).orderBy("doc_id").collect()))


@pytest.mark.parametrize("line", LINES, ids=range(len(LINES)))
def test_line_is_removed_only_by_matching_rule(judged_lines, line):
    row = judged_lines[line]
    assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == (
        [LINES[line]] if LINES[line] else []
    )
    assert row.kept and row.clean_text == (ARTICLE if LINES[line] else row.text)


def test_drops_document_when_removed_fraction_exceeds_threshold(spark):
    clean_text = generate_prose(5, 300)[:699] + "."
    docs = make_documents_df(
        spark,
        [
            (1, f"{'x' * 300}\n{clean_text}"),
            (2, f"{'x' * 301}\n{clean_text}"),
            (3, "Too short."),
        ],
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df.select("doc_id", "text", "kept")
    ) == [(1, clean_text, "extra")]


def test_rejects_empty_texts_and_handles_empty_input(odd_docs, no_docs):
    empty_texts_df = evaluate_quality(odd_docs).where("n_words = 0")
    assert (
        to_sorted_tuples(empty_texts_df.select("kept", "lost_share"))
        == [(False, 0)] * 4
    )
    assert (
        evaluate_quality(no_docs).collect() == drop_low_quality(no_docs).collect() == []
    )


def test_rules_run_once_in_jvm_without_shuffle(spark, sample_lake):
    plan = get_query_plan(
        drop_low_quality(spark.read.parquet(f"{sample_lake}/documents.parquet"))
    )
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("split(") == 1
    )


def test_query_agrees_with_sample_labels(spark, sample_lake):
    quality_by_id = index_by_key(queries.document_quality(spark, sample_lake), "doc_id")
    labels = [
        row
        for row in read_source_rows(sample_lake, "labels")
        if not quality_by_id[row["doc_id"]]["base_failed"]
    ]
    assert sum(
        quality_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) > 0.99 * len(labels)
