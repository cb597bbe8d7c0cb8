"""SimHash near-duplicate detection using a grid over per-segment popcounts.

A fingerprint is split into segments, and the popcount of each segment is one coordinate of a point.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower bound
on the Hamming distance of their fingerprints. Points within ``d`` steps have a grid cell halfway between
them. Each distinct fingerprint is therefore replicated to the cells within ``d / 2`` steps, and only
fingerprints that share a cell are compared exactly.

With 2-bit segments the grid has 32 dimensions. Two random fingerprints share a cell with probability about
2e-11, so the join scales linearly up to tens of billions. Identical fingerprints are deduplicated, and near
duplicates spread over the grid, because a cell holds only fingerprints that agree in nearly all 32 counts.
Cells that are still oversized are subdivided, repeatedly if needed, so that every near pair still shares a cell.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import limit_arrow_batch_size
from remitlake.llm.columns import document_id, text_digest, text_or_empty
from remitlake.llm.survivors import filter_kept_documents
from remitlake.operators.graph import edge_components, min_component_labels
from remitlake.operators.joins import union_all
from remitlake.session import get_shuffle_partitions, stage_as_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_CELL_BATCH_SIZE = 2**17

# Maximum number of fingerprints compared pairwise in one cell.
MAX_CELL_SIZE = 500


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text without words has fingerprint zero.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *[
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ]
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), ">i8"
            ).astype(np.int64)
        )

    return compute_fingerprints(text.cast("binary"))


def _segment_popcounts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return each fingerprint's grid coordinates: the number of set bits in each segment."""
    segments = fingerprints[:, None] >> np.arange(0, 64, segment_bits) & (
        2**segment_bits - 1
    )
    return np.bitwise_count(segments).astype(np.int8)


def _manhattan_offsets(n_dims: int, radius: int) -> np.ndarray:
    """Return all integer offset vectors with a Manhattan norm of at most ``radius``."""
    unit_vectors = np.eye(n_dims, dtype=np.int8)
    offsets = np.zeros((1, n_dims), np.int8)
    for _ in range(radius):
        expanded = offsets[:, None] + np.vstack([unit_vectors, -unit_vectors])
        offsets = np.unique(np.vstack([offsets, *expanded]), axis=0)
    return offsets


def _iter_cell_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``(cell, fingerprint)`` rows, presorted by cell, into complete cells and rows of oversized cells."""
    pending = np.empty((0, 2), np.int64)
    last_oversized_cell = []
    for batch in batches:
        rows = np.vstack(
            [pending, np.column_stack([batch["cell"], batch["fingerprint"]])]
        )
        cells = rows[:, 0]
        oversized_cells = cells[MAX_CELL_SIZE:][
            cells[MAX_CELL_SIZE:] == cells[:-MAX_CELL_SIZE]
        ]
        is_oversized = np.isin(
            cells, [*last_oversized_cell, *np.unique(oversized_cells)]
        )
        in_last_cell = cells == cells[-1]
        pending = rows[in_last_cell & ~is_oversized]
        last_oversized_cell = cells[is_oversized][-1:]
        yield rows[~in_last_cell & ~is_oversized], rows[is_oversized]
    yield pending, pending[:0]


def _build_star_edges(
    rows: np.ndarray, max_distance: int, segment_bits: int
) -> np.ndarray:
    """Link each fingerprint to the root of its connected component within its cell. Cells must be complete."""
    collisions = np.flatnonzero(rows[1:, 0] == rows[:-1, 0])
    cells, values = rows[np.union1d(collisions, collisions + 1)].T
    points = _segment_popcounts(values, segment_bits)
    root = np.arange(len(values))
    remaining_in_cell = np.searchsorted(cells, cells, "right") - root - 1
    # Compare all pairs within each cell, one row offset at a time.
    for offset in range(1, remaining_in_cell.max(initial=0) + 1):
        candidates = np.flatnonzero(remaining_in_cell >= offset)
        candidates = candidates[
            np.abs(points[candidates] - points[candidates + offset]).sum(axis=1)
            <= max_distance
        ]
        differing_bits = (values[candidates] ^ values[candidates + offset]).view(
            np.uint64
        )
        candidates = candidates[np.bitwise_count(differing_bits) <= max_distance]
        root = min_component_labels(
            root[candidates], root[candidates + offset], len(root)
        )[root]
    return np.column_stack([values[root], values])[values != values[root]]


def _subdivide_cells(assignments: DataFrame, max_distance: int, seed: int) -> DataFrame:
    """Subdivide cells using ``max_distance + 1`` random bit bands; near duplicates match in at least one."""
    bits = np.int64(1) << np.random.default_rng(seed).permutation(64)
    masks = [int(band.sum()) for band in np.array_split(bits, max_distance + 1)]
    cells = [
        F.xxhash64("cell", F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in masks
    ]
    return assignments.select(F.explode(F.array(*cells)).alias("cell"), "fingerprint")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Build ``fingerprint`` edges with the same connected components as the full near-duplicate graph.

    Near duplicates differ in at most ``max_distance`` bits. Each cell emits a star graph per component
    instead of all pairs. Wider segments (4, 8 or 16 bits) produce fewer but larger cells per
    fingerprint and perform better at distances above 2.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segment_bits must be 2, 4, 8 or 16")
    offsets = _manhattan_offsets(64 // segment_bits, math.ceil(max_distance / 2))
    # A cell id packs its coordinates into one integer, using segment_bits bits for each.
    strides = np.int64(1) << np.arange(0, 64, segment_bits)
    chunk_size = math.ceil(_CELL_BATCH_SIZE / len(offsets))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                values = batch["fingerprint"][start : start + chunk_size].to_numpy()
                points = _segment_popcounts(values, segment_bits)
                targets = points[:, None] + offsets
                point_indices, offset_indices = np.nonzero(
                    ((targets >= 0) & (targets <= segment_bits)).all(axis=2)
                )
                cells = (points @ strides)[point_indices] + (offsets @ strides)[
                    offset_indices
                ]
                yield pa.record_batch(
                    {"cell": cells, "fingerprint": values[point_indices]}
                )

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete, oversized in _iter_cell_batches(batches):
            for rows, is_link in (
                (_build_star_edges(complete, max_distance, segment_bits), True),
                (oversized, False),
            ):
                yield pa.record_batch(
                    [*rows.T, np.full(len(rows), is_link)], ["one", "other", "is_link"]
                )

    # Fix the partition count: Spark would size partitions by the small input, ignoring the fan-out.
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct_fingerprints = (
        fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    )
    assignments = distinct_fingerprints.mapInArrow(
        assign_cells, "cell bigint, fingerprint bigint"
    )
    edge_dfs = []
    while True:
        # Use a total ordering so that retried tasks emit the same edges.
        by_cell = assignments.repartition("cell").sortWithinPartitions(
            "cell", "fingerprint"
        )
        compared = by_cell.mapInArrow(
            build_cell_edges, "one bigint, other bigint, is_link boolean"
        )
        staged = stage_as_parquet(compared.distinct())
        edge_dfs.append(staged.filter("is_link").drop("is_link"))
        oversized = (
            staged.filter("NOT is_link").drop("is_link").toDF("cell", "fingerprint")
        )
        if not oversized.count():
            return union_all(edge_dfs)
        assignments = _subdivide_cells(oversized, max_distance, seed=len(edge_dfs))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept, text_sha256`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; null and empty
    texts are included with fingerprint zero. ``component_id`` is the smallest ``doc_id`` in the connected
    component, or null if all are null. In each component, exactly one row with that id is marked ``kept``.
    """
    # Materialize the fingerprints to keep the row ids stable, as they distinguish duplicate rows.
    fingerprints = stage_as_parquet(
        limit_arrow_batch_size(docs).select(
            document_id(),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
            text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    labels = edge_components(
        build_fingerprint_edges(fingerprints, max_distance, segment_bits)
    )
    labelled = stage_as_parquet(
        fingerprints.join(
            labels.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", F.coalesce("label", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest", "row")
    representatives = stage_as_parquet(
        labelled.groupBy("label")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    representative = F.coalesce("leader", sort_key)
    return labelled.join(representatives, "label", "left").select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative["row"] == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        docs,
        find_near_duplicates(
            docs, shingle_words=shingle_words, max_distance=max_distance
        ),
    )
