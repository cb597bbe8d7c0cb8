"""Language identification using bit-sliced Bloom filters of n-grams, one per language.

All filters share the same hash functions and one table, in which each slot stores one bit per
language. ANDing an n-gram's slots gives a bitmask of the languages that contain it, so counting the
set bits per language over a text scores all languages in a single pass.

N-grams are extracted from the UTF-8 bytes of the lowercased text, with words separated by single spaces.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.llm.batches import (
    flatten_to_bytes,
    limit_arrow_batch_size,
    cache_per_worker,
)
from remitlake.llm.columns import valid_utf8_text, expand_struct
from remitlake.session import stage_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_BYTES = (3, 5)
_BLOCK_BYTES = 2**18
_SLOT_BITS = 21
# Odd multipliers, one for each hash function.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of integer-encoded n-grams from ``texts``, along with their row indices."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, bounds = flatten_to_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[bounds[:-1]] = True
    data = data[keep_mask]
    row_ids = row_ids[keep_mask]
    for size in _NGRAM_BYTES:
        for start in range(0, len(data) - size + 1, _BLOCK_BYTES):
            end = min(start + _BLOCK_BYTES, len(data) - size + 1)
            ngrams = np.zeros(end - start, np.uint64)
            for offset in range(size):
                ngrams <<= 8
                ngrams |= data[start + offset : end + offset]
            in_same_row = (
                row_ids[start:end] == row_ids[start + size - 1 : end + size - 1]
            )
            yield ngrams[in_same_row], row_ids[start:end][in_same_row]


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        (ngrams * np.uint64(multiplier) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``i`` uses bit ``i % 8`` of ``planes[i // 8]`` (2 MiB per eight languages)."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def holding(cls, ngrams_by_language: dict[str, np.ndarray]) -> "LanguageFilters":
        planes = np.zeros((-(-len(ngrams_by_language) // 8), 2**_SLOT_BITS), np.uint8)
        false_positive_rates = []
        for language_id, ngrams in enumerate(ngrams_by_language.values()):
            plane = planes[language_id // 8]
            bit = 1 << language_id % 8
            plane[np.concatenate(_hash_to_slots(ngrams))] |= bit
            false_positive_rates.append(
                (np.count_nonzero(plane & bit) / len(plane)) ** len(_HASH_MULTIPLIERS)
            )
        return cls(tuple(ngrams_by_language), planes, np.array(false_positive_rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that match each language."""
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.planes), 8))
        for ngrams, row_ids in _iter_ngrams(texts):
            if not len(row_ids):
                continue
            row_slice, row_ids, slots = (
                slice(row_ids[0], row_ids[-1] + 1),
                row_ids - row_ids[0],
                _hash_to_slots(ngrams),
            )
            totals[row_slice] += np.bincount(row_ids)
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                mask_counts = np.bincount(
                    256 * row_ids + masks, minlength=256 * (row_ids[-1] + 1)
                )
                hits[row_slice, plane_index] += (
                    mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
                )
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        # Correct for false positives, which favour fuller filters: a true fraction s appears as s + (1 - s) * rate.
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def train_language_filters(
    labelled_df: DataFrame,
    *,
    min_frequency: float = 4e-6,
    min_frequency_ratio: float = 0.2,
) -> LanguageFilters:
    """Train Bloom filters on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``,
    which caps each filter at ``1 / min_frequency`` n-grams regardless of corpus size. It must also reach
    ``min_frequency_ratio`` times its highest frequency in any language, to exclude quotations and mislabelled rows.
    """
    train_df = labelled_df.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    language_counts_df = (
        train_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.uint8)
            )
            block_counts = [
                pa.array(ngrams << 8 | language_ids[row_ids]).value_counts()
                for ngrams, row_ids in _iter_ngrams(batch["text"])
            ]
            if block_counts:
                counts = pa.Table.from_struct_array(pa.chunked_array(block_counts))
                sums = counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                keys = sums["values"].cast(pa.int64())
                yield from pa.table({"key": keys, "n": sums["counts_sum"]}).to_batches()

    ngram_counts_df = stage_as_parquet(
        limit_arrow_batch_size(train_df)
        .mapInArrow(count_ngrams, "key bigint, n bigint")
        .groupBy(
            F.shiftright("key", 8).alias("gram"),
            F.col("key").bitwiseAND(255).alias("language"),
        )
        .agg(F.sum("n").alias("n"))
    )
    totals_df = ngram_counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    profiles = (
        ngram_counts_df.join(F.broadcast(totals_df), "language")
        .withColumn("frequency", F.col("n") / F.col("total"))
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(F.col("frequency") >= min_frequency_ratio * F.col("highest"))
        .select("language", "gram")
        .toArrow()
    )
    language_ids = profiles["language"].to_numpy()
    ngrams = profiles["gram"].to_numpy().astype(np.uint64)
    return LanguageFilters.holding(
        {name: ngrams[language_ids == i] for i, name in enumerate(languages)}
    )


def identify_language(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that match the predicted language.

    Only the ``text`` column is read. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if ``filters`` has no languages. Ties are broken by most training rows, then by
    language name.
    """
    get_filters = cache_per_worker(
        docs_df.sparkSession, LanguageFilters, *astuple(filters)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = get_filters().languages
        predicted_ids = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        if languages and has_letters.any():
            match_rates = get_filters().shares(texts.filter(has_letters)).clip(0, 1)
            predicted_ids[has_letters], scores[has_letters] = match_rates.argmax(
                axis=1
            ), match_rates.max(axis=1)
        labels = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return expand_struct(limit_arrow_batch_size(docs_df), predict(valid_utf8_text()))


def drop_unknown_languages(
    docs_df: DataFrame, filters: LanguageFilters, *, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` in any language, preserving the input columns.

    If ``filters`` has no languages, texts cannot be scored, so only those without letters are dropped.
    """
    if not filters.languages:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs_df.select(F.struct("*").alias("document"), "text"), filters
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return scored_df.filter(is_known_language).select("document.*")
