"""Tests for SimHash fingerprints and the grid join against brute-force reference implementations."""

import random
import re

import pytest
import xxhash

from remitlake.llm import queries, simhash
from remitlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from remitlake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents_df,
    generate_prose,
)
from tests.support import read_source_rows, get_query_plan

MASK_64 = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & MASK_64).bit_count() <= max_distance
    ]


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(distinct, find_near_pairs(distinct, 2))
    return to_sorted_tuples(
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, fp in doc_fingerprints
                    if fp in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize(
    "distance, segment_bits", [(2, 2), (1, 2), (0, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_join_components_match_brute_force(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, MASK_64, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        bits_to_flip = rng.choice(
            [rng.sample(range(64), rng.randint(1, 5)), rng.sample(range(58, 64), 2)]
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        edges = build_fingerprint_edges(
            fingerprints_df, distance, segment_bits
        ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_pairs(set(signed), distance)
    )


def test_splitting_oversized_cells_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_CELL_SIZE", 40)
    # Each fingerprint has exactly one set bit per bit pair, so all map to the same grid point.
    rng = random.Random(1)
    alternating_bits = int("01" * 32, 2)
    fingerprints = {
        alternating_bits ^ sum(3 << 2 * pair for pair in rng.sample(range(12), n % 6))
        for n in range(600)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges_df = build_fingerprint_edges(fingerprints_df, 2, 16)
    assert "Union" in get_query_plan(edges_df)
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints, 2))


def test_deduplicates_chained_edits_and_edge_case_rows(spark):
    words = generate_prose(3, 3_000).split()
    edited_rows = []
    for step in range(40):
        words[70 * step] = "edited"
        edited_rows.append((200 - step, " ".join(words)))
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        (20, "Two\twords"),
        (21, "two  WORDS"),
        (22, "É a"),
        (23, "é a"),
    ]
    docs = make_documents_df(spark, rows)
    expected = reference_clusters(rows)
    actual = find_near_duplicates(docs).collect()
    assert (
        to_sorted_tuples(
            (row.doc_id, row.fingerprint & MASK_64, row.component_id) for row in actual
        )
        == expected
    )
    assert len({row.fingerprint for row in actual if row.component_id == 161}) > 2

    expected_ids = [1, 4, 5, 7, 7, None, -(2**63), 10, 11, 20, 22, 23]
    expected_ids += {
        component_id
        for doc_id, _, component_id in expected
        if doc_id in range(100, 201)
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_sorted_tuples(
        deduped_df.select("doc_id")
    ) == to_sorted_tuples(zip(expected_ids))


def test_handles_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_lake):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_source_rows(sample_lake, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_clusters(rows)
    ]
    assert to_sorted_tuples(
        queries.similar_documents(spark, sample_lake).drop("kept")
    ) == to_sorted_tuples(expected)
