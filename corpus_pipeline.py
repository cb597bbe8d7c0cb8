"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are staged as Parquet in shared storage, so losing an executor only recomputes part of one stage.
Every stage except the last preserves its input columns. See :mod:`remitlake.llm` for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import queries
from remitlake.llm.exact_dedup import drop_exact_duplicates
from remitlake.llm.language import drop_unknown_languages, train_language_filters
from remitlake.llm.packing import pack_sequences, explode_pieces
from remitlake.llm.quality import drop_low_quality
from remitlake.llm.simhash import drop_near_duplicates
from remitlake.llm.tokens import resolve_tokenizer_path
from remitlake.session import stage_as_parquet
from remitlake.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the ``lang`` labels and drop documents that match none of them."""
    return drop_unknown_languages(docs, train_language_filters(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, and recompute ``n_chars`` if present."""
    cleaned_df = drop_low_quality(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_HAMMING_DISTANCE,
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into cost-balanced sequences and return one row per piece."""
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    return explode_pieces(
        pack_sequences(
            docs,
            tokenizer_path,
            end_id=queries.END_ID,
            capacity=queries.SEQUENCE_TOKENS,
        )
    )


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the lake's ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
