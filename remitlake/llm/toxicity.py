"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence. Each model in the chain is a logistic regression on the words
of a text and the probabilities from the upstream models. Those models are overconfident on their own
training rows, so each model is trained on their out-of-fold probabilities, which resemble the ones
it will see at inference time.

Labelled data never covers every form of a word in an inflected language. A stem that recurs within any
passage of a text is therefore added as a hyphen-suffixed word feature, regardless of text length.

Spark draws a bounded sample and reduces each text to its few predictive words. The models are fitted
on that small matrix. A fitted chain is just coefficients and scores any number of rows with column
expressions, without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.columns import document_id, let, named, text_or_empty, expand_struct
from remitlake.operators.pick import first_per_key
from remitlake.session import stage_as_parquet

# Seed words for deriving category labels when only a binary toxicity label is available.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

MAX_SAMPLE_ROWS = 20_000

_MINHASH_COLUMNS = ("first_hash", "second_hash")
_MAX_ITERATIONS = 100
# Critical value of the G-test at p = 0.001.
_MIN_EVIDENCE = 10.8

_LETTER = r"[\p{L}\p{M}]"
# A stem is a fixed-length prefix of a longer word. It recurs if it appears twice in any 100-word window.
_STEM_LETTERS = 5
_PASSAGE_WORDS = 100


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(f"{_LETTER}+"), 0)


def _word_features() -> Column:
    """Return the distinct words and recurring stems of the text."""

    def extract_stem(word: Column, position: Column) -> Column:
        entry = F.struct(
            F.substring(word, 1, _STEM_LETTERS).alias("stem"), position.alias("place")
        )
        return F.when(F.length(word) > _STEM_LETTERS, entry)

    def find_recurring_stems(sorted_stems: Column) -> Column:
        # Entries are sorted by stem and position, so consecutive occurrences of a stem are adjacent.
        def is_recurring(entry: Column, index: Column) -> Column:
            next_entry = F.get(sorted_stems, index + 1)
            return (next_entry["stem"] == entry["stem"]) & (
                next_entry["place"] - entry["place"] < _PASSAGE_WORDS
            )

        return F.transform(
            F.filter(sorted_stems, is_recurring),
            lambda entry: F.concat(entry["stem"], F.lit("-")),
        )

    def with_stems(words: Column) -> Column:
        stems = F.filter(
            F.transform(words, extract_stem), lambda entry: entry.isNotNull()
        )
        return F.array_union(words, let(F.sort_array(stems), find_recurring_stems))

    return let(_tokenize_text(), with_stems)


def _minhash_signature(words: Column) -> Column:
    """Compute MinHashes of word trigrams. Each matches for exact duplicates and most near-duplicates."""

    def compute_minhash(trigrams: Column, name: str) -> Column:
        return F.array_min(
            F.transform(trigrams, lambda trigram: F.xxhash64(trigram, F.lit(name)))
        ).alias(name)

    hashes = F.transform(
        words, lambda _, index: F.xxhash64(F.slice(words, index + 1, 3))
    )
    return let(
        hashes,
        lambda trigrams: F.struct(
            *[compute_minhash(trigrams, name) for name in _MINHASH_COLUMNS]
        ),
    )


def _word_array(words: Sequence[str]) -> Column:
    # Use one literal, which Spark constant-folds into an array, to avoid a JVM call per word.
    return F.array_remove(F.split(F.lit(" ".join(words)), " "), "")


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for one category."""

    category: str
    intercept: float
    word_weights: Mapping[str, float]
    earlier_weights: Sequence[float]

    def probability(self, words: Column, upstream_probs: Column) -> Column:
        """Predict the probability from a text's distinct ``words`` and the array of upstream probabilities."""
        vocabulary = _word_array(list(self.word_weights))
        weights = _word_array(list(map(repr, self.word_weights.values()))).cast(
            "array<double>"
        )
        margin = F.aggregate(
            F.array_intersect(words, vocabulary),
            F.lit(self.intercept),
            lambda acc, word: acc + weights[F.array_position(vocabulary, word) - 1],
        )
        for index, weight in enumerate(self.earlier_weights):
            margin += weight * upstream_probs[index]
        return 1 / (1 + F.exp(-margin))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, returning ``text`` and the 0/1 ``categories``.

    Rows are deduplicated by ``doc_id``, taking the maximum of each label and of the text. Null ids are dropped.
    """
    sampled_labels = (
        labels.groupBy(document_id())
        .agg(*[F.max(named(name).cast("int")).alias(name) for name in categories])
        .dropna(subset="doc_id")
        .dropna("all", subset=list(categories))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select(document_id(), text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", *categories)
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def with_seeded_categories(
    labelled_df: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Derive a label for each category in ``seeds`` from the 0/1 ``toxic`` label.

    A toxic text belongs to the categories whose seed words it contains. If it contains none, e.g. because
    it is in another language, its labels are null (unknown). A non-toxic text gets 0 for every category.
    """

    def derive_labels(words: Column) -> Column:
        has_seed = F.arrays_overlap(
            words, _word_array([word for terms in seeds.values() for word in terms])
        )
        return F.struct(
            *[
                F.when(F.col("toxic") == 0, 0)
                .when(
                    (F.col("toxic") == 1) & has_seed,
                    F.arrays_overlap(words, _word_array(terms)).cast("int"),
                )
                .alias(name)
                for name, terms in seeds.items()
            ]
        )

    return expand_struct(labelled_df, let(_tokenize_text(), derive_labels))


def train_classifier_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 5,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_words: int = 1_000,
    penalty: float = 0.2,
) -> list[CategoryModel]:
    """Fit one model per 0/1 column in ``categories``, in order, on at most ``max_rows`` texts.

    Each model selects from the ``max_words`` words most predictive of its category in the whole sample,
    with an L1 ``penalty`` on the summed loss. It ignores rows with a null label, and predicts a constant
    if its labels are all identical or missing. Exact and near-duplicate texts are deduplicated so that
    they neither inflate the significance of their words nor leak across folds.
    """
    sample_df = _distinct_sample(labelled_df, categories, max_rows)
    vocabularies = [
        _select_predictive_words(sample_df, index, max_words)
        for index in range(len(categories))
    ]
    predictive_words = F.array_intersect(
        "words", _word_array(sorted(set().union(*vocabularies)))
    )
    sample = (
        sample_df.select("draw", predictive_words.alias("words"), "labels")
        .toArrow()
        .sort_by("draw")
    )
    rows_by_word = defaultdict(list)
    for row_index, words in enumerate(sample["words"]):
        for word in words.as_py():
            rows_by_word[word].append(row_index)
    label_matrix = np.array(sample["labels"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    fold_ids = sample["draw"].to_numpy() % folds

    chain, oof_probs = [], []
    for category, labels, vocabulary in zip(categories, label_matrix.T, vocabularies):
        features = [
            (slice(None), np.ones(len(labels))),
            *[(slice(None), probs) for probs in oof_probs],
        ]
        features += [
            (np.array(rows_by_word[word]), np.ones(len(rows_by_word[word])))
            for word in vocabulary
        ]
        (intercept, *weights), _ = _fit(features, labels, penalty)
        word_weights = {
            word: weight
            for word, weight in zip(vocabulary, weights[len(oof_probs) :])
            if weight
        }
        chain.append(
            CategoryModel(category, intercept, word_weights, weights[: len(oof_probs)])
        )
        if len(chain) < len(categories):
            train_labels = [
                np.where(fold_ids == fold, np.nan, labels) for fold in range(folds)
            ]
            oof_probs.append(
                np.choose(
                    fold_ids, [_fit(features, y, penalty)[1] for y in train_labels]
                )
            )
    return chain


def _distinct_sample(
    labelled_df: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    labels = [
        F.when(named(name).cast("int").isin(0, 1), named(name).cast("double"))
        for name in categories
    ]
    df = labelled_df.select(
        F.xxhash64(text_or_empty(), *labels).alias("draw"),
        _word_features().alias("words"),
        F.array(*labels).alias("labels"),
        F.inline(F.array(let(_tokenize_text(), _minhash_signature))),
    )
    for minhash_col in _MINHASH_COLUMNS:
        df = first_per_key(df, [minhash_col, "labels"], ["draw"])
    df = stage_as_parquet(df.drop(*_MINHASH_COLUMNS))
    hash_cutoff = (
        df.select("draw").orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    )
    return df.filter(F.col("draw") <= F.lit(hash_cutoff))


def _select_predictive_words(
    sample_df: DataFrame, category_index: int, max_words: int
) -> list[str]:
    """Return the words with the most significant positive association with a category, by G-test."""
    df = sample_df.select(
        "words", F.col("labels")[category_index].alias("label")
    ).dropna()
    base_rate = df.agg(F.avg("label")).first()[0]
    rate = F.col("rate")
    if base_rate in (None, 0, 1):
        return []
    class_rates = [(rate, base_rate), (1 - rate, 1 - base_rate)]
    kl_divergence = sum(
        F.zeroifnull(observed * F.log(observed / expected))
        for observed, expected in class_rates
    )
    ranked_words = (
        df.select(F.explode("words").alias("word"), "label")
        .groupBy("word")
        .agg(F.avg("label").alias("rate"), F.count("*").alias("texts"))
        .withColumn("evidence", 2 * F.col("texts") * kl_divergence)
        .filter((rate > base_rate) & (F.col("evidence") >= _MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "word")
    )
    return [row.word for row in ranked_words.take(max_words)]


def _fit(
    features: list[tuple], labels: np.ndarray, penalty: float
) -> tuple[list[float], np.ndarray]:
    """Fit an L1 logistic regression by coordinate descent; return the weights and each row's probability.

    Each feature is a ``(row indices, values)`` pair, and the first is the intercept. Rows with a NaN
    label are excluded from training.
    """
    is_labelled = ~np.isnan(labels)
    is_positive = labels == 1
    weights = np.zeros(len(features))
    # Smooth the intercept so that nothing is flagged when there are no labels.
    weights[0] = math.log((is_positive.sum() + 0.1) / ((labels == 0).sum() + 0.9))
    margins = np.full(len(labels), weights[0])
    for iteration in range(
        _MAX_ITERATIONS if 0 < is_positive.sum() < is_labelled.sum() else 0
    ):
        # Most weights stay at zero, so revisit those only every tenth iteration.
        for index in np.flatnonzero(weights) if iteration % 10 else range(len(weights)):
            rows, values = features[index]
            probs = _sigmoid(margins[rows]) * is_labelled[rows]
            curvature = np.sum(probs * (1 - probs) * values**2) + 1e-9
            unpenalized = (
                weights[index]
                - np.sum((probs - is_positive[rows]) * values) / curvature
            )
            thresholded = math.copysign(
                max(abs(unpenalized) - (index > 0) * penalty / curvature, 0),
                unpenalized,
            )
            step = min(max(thresholded - weights[index], -1), 1)
            weights[index] += step
            margins[rows] += step * values
    return weights.tolist(), _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def score_toxicity(
    docs: DataFrame, chain: Sequence[CategoryModel], *, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` column and a ``<category>`` flag to ``docs`` for each model in ``chain``.

    A flag is true when the score is at least ``threshold``. A null or empty text gets the same score
    as a text with no predictive words.
    """
    vocabulary = _word_array(
        sorted({word for model in chain for word in model.word_weights})
    )

    def predict_probs(words: Column) -> Column:
        probs = F.array().cast("array<double>")
        for model in chain:
            probs = let(
                probs,
                lambda upstream: F.array_append(
                    upstream, model.probability(words, upstream)
                ),
            )
        return probs

    def to_struct(probs: Column) -> Column:
        scores = {model.category: probs[index] for index, model in enumerate(chain)}
        return F.struct(
            *[score.alias(f"{name}_score") for name, score in scores.items()],
            *[(score >= threshold).alias(name) for name, score in scores.items()],
        )

    return expand_struct(
        docs,
        let(
            let(F.array_intersect(_word_features(), vocabulary), predict_probs),
            to_struct,
        ),
    )
