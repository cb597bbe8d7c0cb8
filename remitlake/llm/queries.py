"""Queries that run each corpus operator on a full data lake table with production parameters.

The lake holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``pages`` (page_id,
url, html). Results contain checksums instead of token ids, so that runs are cheap to compare.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import chunked_bpe, packing, token_files, toxicity
from remitlake.llm.exact_dedup import find_exact_duplicates
from remitlake.llm.language import identify_language, train_language_filters
from remitlake.llm.licenses import scan_licenses
from remitlake.llm.main_text import extract_main_text
from remitlake.llm.quality import evaluate_quality
from remitlake.llm.simhash import find_near_duplicates
from remitlake.llm.tokens import resolve_tokenizer_path
from remitlake.session import create_temp_folder
from remitlake.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def _read_documents(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, source, "documents", spread=True).select(
        "doc_id", "text", *extra_columns
    )


def _crc32(ids: Column) -> Column:
    @F.arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(token_ids.astype("<u4"))
                for token_ids in id_lists.to_numpy(False)
            ],
            pa.int64(),
        )

    return compute_checksums(ids)


def token_file_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all token ids to ORC files, read them back, and return each document's offset and checksum.

    Without a ``target`` folder, the files are temporary and last until the application ends.
    """
    folder = target or create_temp_folder(spark)
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), folder, end_id=END_ID
    )
    stored_tokens = token_files.read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", _crc32(F.col("ids")).alias("ids_crc32")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, source, "lang").withColumn("held_out", held_out)
    filters = train_language_filters(docs.filter(~F.col("held_out")))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def identical_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates by text, marking the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, source, "documents"), keep="largest")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    docs = _read_documents(spark, source)
    components = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for insults, then degradation, then overall toxicity.

    The classifier chain is trained on at most 20,000 labelled documents.
    """
    docs = _read_documents(spark, source)
    sample = toxicity.sample_labelled_documents(
        docs, read_table(spark, source, "labels"), ["toxic"]
    )
    categories = [*toxicity.CATEGORY_SEEDS, "toxic"]
    chain = toxicity.train_classifier_chain(
        toxicity.with_seeded_categories(sample), categories
    )
    score_columns = [f"{name}_score" for name in reversed(categories)]
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", "toxic", *score_columns
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule, and pass/fail flags."""
    return evaluate_quality(_read_documents(spark, source)).drop("text", "clean_text")


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_table(spark, source, "pages", spread=True))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences and return each piece's sequence and offset."""
    docs = read_table(spark, source, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    return packing.explode_pieces(
        packing.pack_sequences(docs, tokenizer, end_id=END_ID, capacity=SEQUENCE_TOKENS)
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's confirmed licenses and detected license notices."""
    return scan_licenses(_read_documents(spark, source)).select(
        "doc_id", "licenses", "notices"
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, reusing shared chunks, and return digests of the ids and decoded text."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    return chunked_bpe.encode_documents(
        _read_documents(spark, source), tokenizer, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
