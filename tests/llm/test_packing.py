"""Tests that sequence packing preserves all tokens, adds little padding and matches the greedy reference."""

import math
import random
from statistics import pstdev

import numpy as np
import pytest

from remitlake.llm import queries
from remitlake.llm.packing import balance_sequences, pack_sequences, explode_pieces
from remitlake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    crc32,
    make_documents_df,
    library_ids,
    generate_prose,
)
from tests.support import read_source_rows, group_by_key, index_by_key, collect_rows


def reference_packing(lengths: list[int], capacity: int, weight: float) -> list[tuple]:
    """Pack documents greedily, using linear scans instead of heaps."""
    sequences = range(math.ceil(sum(lengths) / capacity))
    costs = [0.0 for _ in sequences]
    used = [0 for _ in sequences]
    pieces = [[] for _ in sequences]
    remaining = {doc_index: (length, 0) for doc_index, length in enumerate(lengths)}
    while remaining:
        doc_index = min(remaining, key=lambda i: (-remaining[i][0], i))
        length, start = remaining.pop(doc_index)
        candidates = [i for i in sequences if used[i] + length <= capacity]
        seq_index = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else min(sequences, key=used.__getitem__)
        )
        piece_length = min(length, capacity - used[seq_index])
        pieces[seq_index].append((doc_index, start, piece_length, used[seq_index]))
        costs[seq_index] += piece_length + weight * piece_length**2
        used[seq_index] += piece_length
        if piece_length < length:
            remaining[doc_index] = (length - piece_length, start + piece_length)
    return list(zip(costs, pieces))


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    lengths = [
        rng.choice([1, 64, 128, rng.randint(1, 40), rng.randint(1, 200)])
        for _ in range(5 * seed)
    ]
    assert balance_sequences(lengths, 64, 0.1) == reference_packing(lengths, 64, 0.1)


def test_quadratic_weight_reduces_cost_variance():
    rng = random.Random(1)
    lengths = [
        rng.choice([rng.randint(1, 30), rng.randint(1, 400)]) for _ in range(2_000)
    ]

    def compute_cost_stddev(weight: float) -> float:
        sequences = balance_sequences(lengths, 1_024, weight)
        return pstdev(
            sum(piece.length**2 for piece in pieces) for _, pieces in sequences
        )

    assert compute_cost_stddev(1.0) < compute_cost_stddev(0.0) / 2


def test_packs_edge_case_rows_with_trailing_padding(odd_docs, word_tokenizer):
    packed = pack_sequences(
        odd_docs, word_tokenizer, end_id=2, capacity=100, pad_id=9
    ).collect()
    encoded = [
        (doc_id, [*library_ids(word_tokenizer, text), 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    ]
    actual = []
    for sequence in packed:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (100 - sequence.n_tokens)
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual += [
                (doc_id, doc_tokens, start + n, ids[offset + n]) for n in range(length)
            ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected) and len(
        packed
    ) == math.ceil(len(expected) / 100)


def test_result_is_independent_of_partitioning(spark, word_tokenizer):
    rows = [(n, generate_prose(n % 40, 5 + n % 40)) for n in range(200)]
    options = {"end_id": 2, "capacity": 128, "pool_bytes": 5_000}
    single_partition, multi_partition = (
        to_sorted_tuples(
            pack_sequences(make_documents_df(spark, rows, n), word_tokenizer, **options)
        )
        for n in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len({sequence_id >> 32 for sequence_id, *_ in single_partition}) > 3
    )


def test_packs_all_duplicate_rows_when_pool_size_is_exceeded(spark, word_tokenizer):
    docs = make_documents_df(spark, [(1, "a b c")] * 3_000)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        packed = index_by_key(
            pack_sequences(docs, word_tokenizer, end_id=2, pool_bytes=1_000),
            "sequence_id",
        )
    assert sum(row["n_tokens"] for row in packed.values()) == 12_000 and len(packed) > 3


def test_handles_empty_input(no_docs, word_tokenizer):
    assert (
        explode_pieces(pack_sequences(no_docs, word_tokenizer, end_id=2)).collect()
        == []
    )


def test_query_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_lake, word_tokenizer
):
    texts = index_by_key(read_source_rows(sample_lake, "documents"), "doc_id", "text")
    ids_by_doc = {
        doc_id: [*library_ids(word_tokenizer, text), 2]
        for doc_id, text in texts.items()
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample_lake))
    for piece in pieces:
        assert piece["ids_crc32"] == crc32(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )

    def sum_contiguous_lengths(key_col: str, offset_col: str) -> dict[int, int]:
        end_offsets = dict.fromkeys(
            group_by_key(pieces, lambda piece: piece[key_col]), 0
        )
        for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
            assert piece[offset_col] == end_offsets[piece[key_col]]
            end_offsets[piece[key_col]] += piece["length"]
        return end_offsets

    assert sum_contiguous_lengths("doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequence_lengths = sum_contiguous_lengths("sequence_id", "offset").values()
    assert max(sequence_lengths) == 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )
