"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its document digests into runs. In binomial round ``r``, nodes whose ids differ
in bit ``r`` exchange and merge runs. To avoid collecting all data at a single root, one peer takes
the digests whose bit ``r`` is 0 and the other takes the rest. Each digest range therefore has its own
binomial tree, and load is roughly balanced across nodes at every level. Several rounds are combined
into one shuffle, giving a multiway merge.

Each merge keeps one entry per text, the one with the smallest id, so heavily duplicated texts do not
cause skew. Entries count as duplicates only if the digest, an independent hash and the length all
match, and the detected duplicates are then verified byte by byte.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import flatten_to_bytes
from remitlake.llm.columns import document_id, text_digest, text_or_empty
from remitlake.llm.survivors import might_contain_doc_id, filter_kept_documents
from remitlake.session import stage_as_parquet

# Target number of entries per node (about 35 MB), used to choose the node count.
ENTRIES_PER_NODE = 500_000

# Fields are big-endian so that entries sort bytewise: by text key, then with the preferred id first.
_TEXT_KEY_DTYPE = np.dtype([("digest", "V32"), ("witness", ">i8"), ("length", ">i4")])
_ENTRY_DTYPE = np.dtype(
    [
        ("text", _TEXT_KEY_DTYPE),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
# XOR masks that convert between a signed id and an unsigned rank, where the id to keep has the smallest rank.
_RANK_MASKS = {"smallest": np.uint64(2**63), "largest": np.uint64(2**63 - 1)}

_RUN_SCHEMA = "node bigint, run binary"
_GROUP_SCHEMA = "digest binary, witness bigint, length int, keep_id bigint, keep_row bigint, group_size bigint"


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    rounds_per_shuffle: int = 3,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs_df``.

    Rows are grouped by text, treating null as empty. Exactly one row per group is marked ``kept``: the
    one with the smallest or largest ``doc_id``. Null ids rank last and ties are broken arbitrarily.
    Each merge combines up to ``2 ** rounds_per_shuffle`` peers. If distinct texts collide on all
    hashes, the job fails rather than dropping one.
    """
    # Materialize the digests to stabilize the row ids, which distinguish otherwise identical rows.
    digests_df = stage_as_parquet(
        docs_df.select(
            document_id(),
            text_digest().alias("digest"),
            F.xxhash64(text_or_empty()).alias("witness"),
            F.octet_length(text_or_empty()).alias("length"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups_df = stage_as_parquet(
        _find_duplicate_groups(digests_df, _RANK_MASKS[keep], rounds_per_shuffle)
    )
    joined_df = digests_df.join(groups_df, list(_TEXT_KEY_DTYPE.names), "left")
    has_duplicates = F.col("group_size").isNotNull()
    _check_hash_collisions(
        docs_df.filter(might_contain_doc_id(joined_df.filter(has_duplicates)))
    )
    return joined_df.select(
        "doc_id",
        F.when(has_duplicates, F.col("keep_id"))
        .otherwise(F.col("doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (~has_duplicates | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, *, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return filter_kept_documents(docs_df, find_exact_duplicates(docs_df, keep=keep))


def _find_duplicate_groups(
    digests_df: DataFrame, rank_mask: np.uint64, rounds_per_shuffle: int
) -> DataFrame:
    """Run the tree merge and return one row for each text that occurs more than once."""
    parallelism = digests_df.sparkSession.sparkContext.defaultParallelism
    num_nodes = max(math.ceil(digests_df.count() / ENTRIES_PER_NODE), 2 * parallelism)
    rounds = range((num_nodes - 1).bit_length())
    first_stage, *later_stages = [
        rounds[start : start + rounds_per_shuffle]
        for start in rounds[::rounds_per_shuffle]
    ]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each batch becomes a run on a random leaf to balance load. Seed by partition so retries are deterministic.
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            leaf = int(rng.integers(2 ** len(rounds)))
            yield from _partition_run(
                _merge_runs(_build_entries(batch, rank_mask)), leaf, first_stage
            ).to_batches()

    runs_df = digests_df.mapInArrow(sort_runs, _RUN_SCHEMA)
    for stage in later_stages:
        runs_df = runs_df.groupBy("node").applyInArrow(
            _make_merge_fn(partial(_partition_run, rounds=stage)), _RUN_SCHEMA
        )
    return runs_df.groupBy("node").applyInArrow(
        _make_merge_fn(lambda run, _: _build_groups_table(run, rank_mask)),
        _GROUP_SCHEMA,
    )


def _make_merge_fn(
    build_output: Callable[[np.ndarray, int], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a node's input runs and passes the result to ``build_output``."""

    def merge(table: pa.Table) -> pa.Table:
        runs, _ = flatten_to_bytes(table["run"].combine_chunks())
        return build_output(
            _merge_runs(runs.view(_ENTRY_DTYPE)), table["node"][0].as_py()
        )

    return merge


def _build_entries(batch: pa.RecordBatch, rank_mask: np.uint64) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["text"]["digest"] = flatten_to_bytes(batch["digest"])[0].view("V32")
    entries["text"]["witness"] = batch["witness"]
    entries["text"]["length"] = batch["length"]
    entries["no_id"] = batch["doc_id"].is_null()
    entries["rank"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
    )
    entries["row"] = batch["row"]
    entries["copies"] = 1
    return entries


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into a single sorted run with one entry per text."""
    # NumPy's stable sort uses Timsort here, which detects and merges the presorted runs.
    entries = np.sort(runs.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = np.flatnonzero(
        np.r_[True, entries["text"][1:] != entries["text"][:-1]]
    )
    run = entries[group_starts]
    run["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return run


def _partition_run(run: np.ndarray, node: int, rounds: range) -> pa.Table:
    """Partition a node's run by digest prefix across its peers for the given ``rounds``."""
    num_peers = 2 ** len(rounds)
    digest_prefixes = np.ndarray(len(run), ">u8", run, strides=_ENTRY_DTYPE.itemsize)
    buckets, bucket_starts = np.unique(
        (digest_prefixes >> (64 - rounds.stop)) % num_peers, return_index=True
    )
    base_node = node & ~((num_peers - 1) << rounds.start)
    return pa.table(
        {
            "node": base_node | buckets.astype(np.int64) << rounds.start,
            "run": [part.tobytes() for part in np.split(run, bucket_starts[1:])],
        }
    )


def _build_groups_table(run: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "digest": pa.array(run["text"]["digest"].tolist(), pa.binary()),
            "witness": run["text"]["witness"].astype(np.int64),
            "length": run["text"]["length"].astype(np.int32),
            "keep_id": pa.array(
                (run["rank"] ^ rank_mask).view(np.int64), mask=run["no_id"].copy()
            ),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["copies"].astype(np.int64),
        }
    )


def _check_hash_collisions(duplicates_df: DataFrame) -> None:
    distinct_texts_df = duplicates_df.select(text_or_empty().alias("text")).distinct()
    hash_counts_df = distinct_texts_df.groupBy(
        text_digest(), F.xxhash64("text"), F.octet_length("text")
    ).count()
    if not hash_counts_df.filter(F.col("count") > 1).isEmpty():
        raise ValueError("Different texts agree in SHA-256, XXH64 and length")
