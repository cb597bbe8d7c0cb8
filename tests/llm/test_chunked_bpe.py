"""Tests for chunked BPE encoding and decoding against the tokenizers library."""

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitlake.llm import chunked_bpe, queries
from remitlake.llm.batches import flatten_to_bytes
from remitlake.llm.chunked_bpe import (
    chunk_bounds,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from remitlake.llm.tokens import Encoder
from remitlake.session import stage_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    to_sorted_tuples,
    make_documents_df,
    library,
    library_ids,
    generate_prose,
    sha256,
)
from tests.support import read_source_rows, get_query_plan

PASSAGE = generate_prose(1, 400) + "".join(generate_edge_case_texts(40, 30))
OVERLAPPING_DOCS = [
    (100 + n, f"{generate_prose(n, 3 + n)}{PASSAGE[n:]}{generate_prose(-n, 20)}")
    for n in range(2, 30)
]


def test_chunk_boundaries_are_content_defined():
    def get_chunks(text: str) -> set[str]:
        data, text_bounds = flatten_to_bytes(pa.array([text]))
        return {
            str(data[a:b], "utf-8")
            for a, b in pairwise(chunk_bounds(data, text_bounds, 64))
        }

    standalone = get_chunks(PASSAGE)
    embedded = get_chunks(f"Before é {PASSAGE} after")
    assert len(standalone) > 20 and len(standalone - embedded) <= 3


def test_repairs_arbitrary_chunk_boundaries(byte_tokenizer):
    encoder = Encoder(Path(byte_tokenizer).read_text())
    rng = random.Random(6)
    for text in [
        *generate_edge_case_texts(3_000, 25),
        "a" * 500,
        " " * 99 + "x",
        generate_prose(1, 30),
    ]:
        split_points = sorted(
            rng.sample(
                range(1, len(text)), min(rng.randint(1, 12), max(len(text) - 1, 0))
            )
        )
        chunks = [
            text[begin:end] for begin, end in pairwise([0, *split_points, len(text)])
        ]
        draft_ids = np.array(
            [
                token_id
                for chunk in chunks
                for token_id in library_ids(byte_tokenizer, chunk)
            ],
            np.int32,
        )
        byte_offsets = [len(text[:point].encode()) for point in split_points]
        assert repair_chunk_boundaries(
            encoder, text.encode(), draft_ids, byte_offsets
        ).tolist() == library_ids(byte_tokenizer, text)


def test_shared_chunks_cover_most_of_repeated_passage(spark):
    texts = make_documents_df(spark, OVERLAPPING_DOCS).select(
        F.col("doc_id").alias("key"), "text"
    )
    spans = chunked_bpe.shared_chunks(texts, 64).collect()
    assert sum(span.end - span.begin for span in spans) > 0.8 * len(
        OVERLAPPING_DOCS
    ) * len(PASSAGE.encode())
    assert len({span.chunk for span in spans}) < len(spans) / 20


def test_round_trips_edge_case_and_overlapping_rows(spark, byte_tokenizer):
    rows = EDGE_CASE_ROWS + OVERLAPPING_DOCS
    encoded = encode_documents(
        make_documents_df(spark, rows), byte_tokenizer, chunk_bytes=64
    )
    expected = [
        (doc_id, library_ids(byte_tokenizer, text), text or "") for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        decode_documents(encoded, byte_tokenizer)
    ) == to_sorted_tuples(expected)


def test_chunk_hash_collisions_do_not_affect_encoding(
    spark, byte_tokenizer, monkeypatch
):
    original_shared_chunks = chunked_bpe.shared_chunks
    monkeypatch.setattr(
        chunked_bpe,
        "shared_chunks",
        lambda *args: original_shared_chunks(*args).withColumn(
            "chunk", F.col("chunk") % 3
        ),
    )
    encoded = encode_documents(
        make_documents_df(spark, OVERLAPPING_DOCS), byte_tokenizer, chunk_bytes=64
    )
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (doc_id, library_ids(byte_tokenizer, text)) for doc_id, text in OVERLAPPING_DOCS
    )


def test_row_key_collisions_do_not_affect_encoding(spark, byte_tokenizer, monkeypatch):
    """Rows with colliding keys receive each other's spans, which may split multibyte characters."""
    original_shared_chunks = chunked_bpe.shared_chunks
    rows = [*OVERLAPPING_DOCS, (1, "字😀" * 900), (2, "")]

    def assign_chunks_to_all_keys(texts, chunk_bytes):
        return (
            original_shared_chunks(texts, chunk_bytes)
            .drop("key")
            .crossJoin(texts.select("key"))
        )

    monkeypatch.setattr(chunked_bpe, "shared_chunks", assign_chunks_to_all_keys)
    encoded = encode_documents(
        make_documents_df(spark, rows), byte_tokenizer, chunk_bytes=64
    )
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (doc_id, library_ids(byte_tokenizer, text)) for doc_id, text in rows
    )


def test_duplicate_rows_reuse_encoded_chunks(spark, byte_tokenizer, monkeypatch):
    chunk_count = spark.sparkContext.accumulator(0)
    original_assembled = chunked_bpe._assembled
    text = generate_prose(1, 200)

    def count_and_assemble(encoder, texts, chunks):
        chunk_count.add(sum(map(len, chunks)))
        return original_assembled(encoder, texts, chunks)

    monkeypatch.setattr(chunked_bpe, "_assembled", count_and_assemble)
    encoded = encode_documents(
        make_documents_df(spark, [(1, text)] * 100), byte_tokenizer, chunk_bytes=64
    )
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        [(1, library_ids(byte_tokenizer, text))] * 100
    )
    assert chunk_count.value == 100 * (
        len(chunk_bounds(*flatten_to_bytes(pa.array([text])), 64)) - 1
    )


def test_texts_are_shuffled_only_once(spark, byte_tokenizer):
    encoded = encode_documents(
        stage_as_parquet(
            make_documents_df(spark, OVERLAPPING_DOCS).select("doc_id", "text")
        ),
        byte_tokenizer,
    )
    encoded.collect()
    assert "ReusedExchange" in get_query_plan(encoded)


def test_decoding_arbitrary_ids_matches_library(spark, byte_tokenizer):
    rng = random.Random(8)
    id_lists = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=length % 9)
        for length in range(500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [64, None]]], "ids array<int>"
    )
    expected = [
        (ids, library(byte_tokenizer).decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    assert to_sorted_tuples(
        decode_documents(ids_df, byte_tokenizer)
    ) == to_sorted_tuples([*expected, (None, ""), ([64, None], "a")])


def test_handles_empty_input(no_docs, byte_tokenizer):
    assert encode_documents(no_docs, byte_tokenizer, round_trip=True).collect() == []
    assert (
        decode_documents(
            encode_documents(no_docs, byte_tokenizer), byte_tokenizer
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(no_docs, word_tokenizer):
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        encode_documents(no_docs, word_tokenizer)


def test_query_digests_match_library(spark, sample_lake, byte_tokenizer):
    expected = []
    for row in read_source_rows(sample_lake, "documents"):
        ids = library_ids(byte_tokenizer, row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(row["text"]),
            )
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_lake)
    ) == to_sorted_tuples(expected)
