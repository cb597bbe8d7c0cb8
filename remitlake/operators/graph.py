"""Connected components and shortest paths for members with shared attributes, e.g. customers and tokens.

Both algorithms take ``(member, shared)`` rows of two string columns. An attribute shared by n members
produces n edges rather than one per pair. Every iteration is materialized to shared storage, so query
plans stay short and losing an executor costs at most part of one iteration.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.operators.joins import skew_lookup_join, allow_skew_split, union_all
from remitlake.session import checkpoint, run_concurrently, stage_as_parquet

# Number of Arrow batches a task holds in memory at a time: a million edges by default.
_BATCHES_PER_CHUNK = 100
EDGES_PER_TASK = 250_000

# Shortcut edges double in length each iteration; this many doublings span any chain that fits in a table.
_MAX_DOUBLINGS = 40
_FOLD_AFTER = 8


def _filter_shared_attributes(memberships: DataFrame) -> DataFrame:
    """Return the distinct rows of attributes with multiple members, adding the minimum member as ``least``."""
    shared_attrs = (
        memberships.groupBy("shared")
        .agg(F.min("member").alias("least"), F.max("member").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
    )
    return allow_skew_split(
        memberships.join(stage_as_parquet(shared_attrs.drop("greatest")), "shared")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("node", "neighbour")]
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(member, component)`` for members linked to another member. Component labels are arbitrary."""
    edges = _filter_shared_attributes(memberships).filter(
        F.col("member") != F.col("least")
    )
    return edge_components(edges.select("least", "member")).toDF("member", "component")


def edge_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for an edge list of two same-typed columns; connected nodes share a label.

    In each iteration, every task computes the components of its local edges. Each node is relabelled
    to the node with the smallest hash that any task connected it to, and the resulting self-loops are
    dropped. A node is always compared with at least its neighbours, so regardless of partitioning, an
    iteration removes a constant fraction of the nodes in expectation (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The number of iterations is therefore
    logarithmic, and each is cheaper than the last.
    """
    edges = stage_as_parquet(edge_list.toDF("node", "neighbour"))
    label_maps = []
    while edge_count := edges.count():
        # Use fewer, larger partitions: the more edges a task sees, the more it can contract.
        coalesced_edges = edges.coalesce(math.ceil(edge_count / EDGES_PER_TASK))
        label_maps.append(
            stage_as_parquet(_renaming(coalesced_edges, seed=len(label_maps)))
        )
        edges = stage_as_parquet(_contract_edges(edges, label_maps[-1]))

    labels = edges.select("node", F.col("neighbour").alias("label"))
    for label_map in reversed(label_maps):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = label_map.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-based node with the smallest node in its component, given edges ``(src, dst)``."""
    # Vectorized union-find: link each root to a smaller one, then apply path compression.
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _renaming(edges: DataFrame, seed: int) -> DataFrame:
    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = (
                pc.list_flatten(table["ends"]).combine_chunks().dictionary_encode()
            )
            src, dst = endpoints.indices.to_numpy().reshape(-1, 2).T
            node_hashes = np.empty(len(endpoints.dictionary), np.int64)
            node_hashes[endpoints.indices.to_numpy()] = pc.list_flatten(
                table["ranks"]
            ).to_numpy()
            nodes_by_rank = np.argsort(node_hashes)
            ranks = np.argsort(nodes_by_rank)
            roots = min_component_labels(ranks[src], ranks[dst], len(ranks))
            labels = endpoints.dictionary.take(nodes_by_rank[roots[ranks]])
            yield pa.record_batch({"node": endpoints.dictionary, "label": labels})

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.select(
            F.array("node", "neighbour").alias("ends"),
            F.array(hash_node("node"), hash_node("neighbour")).alias("ranks"),
        )
        .mapInArrow(label_local_components, f"node {node_type}, label {node_type}")
        .groupBy("node")
        .agg(F.min_by("label", hash_node("label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    return (
        edges.join(label_map.toDF("node", "one"), "node")
        .join(label_map.toDF("neighbour", "other"), "neighbour")
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("node"),
            F.greatest("one", "other").alias("neighbour"),
        )
        .distinct()
    )


def find_nearest_seed(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(member, hops, seed)`` for each distinct ``member`` in ``seeds`` and all reachable members.

    ``hops`` is the number of shared attributes on the shortest path to a seed, and ``seed`` is the
    smallest seed at that distance. Distances propagate from the seeds until they converge. Each
    iteration also adds shortcut edges of twice the length along unbranched chains, so a chain takes
    a logarithmic number of iterations instead of one per edge.
    """
    member_node = F.concat(F.lit("m"), "member")
    # Model each shared attribute as its own node, half a hop from each of its members.
    bipartite_edges = _deduplicate_by_member_set(
        stage_as_parquet(_filter_shared_attributes(memberships))
    ).select(
        member_node.alias("node"),
        F.concat(F.lit("s"), "shared").alias("neighbour"),
        F.lit(1).cast("bigint").alias("length"),
    )
    seed_distances = seeds.select(
        member_node.alias("node"),
        F.lit(0).cast("bigint").alias("half_hops"),
        F.col("member").alias("seed"),
    )

    def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            seeds.sparkSession, *[partial(checkpoint, df) for df in dfs]
        )

    # ``edges`` holds the base graph followed by its shortcuts, in order of doubling length. Each iteration
    # writes only the distances it improves; these are compacted periodically to keep query plans short.
    frontier, *edges = checkpoint_all(
        seed_distances, _symmetrize_edges(bipartite_edges)
    )
    visited = [frontier]
    while not frontier.isEmpty():
        shortcuts = (
            [_build_shortcut_edges(edges[-1])] if len(edges) <= _MAX_DOUBLINGS else []
        )
        frontier, *new_edges = checkpoint_all(
            _spread_once(frontier, union_all(visited), union_all(edges)), *shortcuts
        )
        edges += new_edges
        visited.append(frontier)
        if len(visited) > _FOLD_AFTER:
            visited = checkpoint_all(_best(union_all(visited)))
    return _best(union_all(visited).filter(F.col("node").startswith("m"))).select(
        F.substr("node", F.lit(2)).alias("member"),
        F.shiftright("half_hops", 1).cast("int").alias("hops"),
        "seed",
    )


def _deduplicate_by_member_set(memberships: DataFrame) -> DataFrame:
    """Keep one attribute per member set; duplicates, such as a couple's second token, add no new paths."""
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in range(2)]
    distinct_attrs = (
        memberships.groupBy("shared")
        .agg(
            F.struct(F.min("member"), F.max("member"), F.count("*"), *digests).alias(
                "holders"
            )
        )
        .groupBy("holders")
        .agg(F.min("shared").alias("shared"))
    )
    return memberships.join(distinct_attrs.select("shared"), "shared")


def _best(distances: DataFrame) -> DataFrame:
    """Return the minimum row for each node, comparing the remaining columns in order."""
    other_cols = [name for name in distances.columns if name != "node"]
    return (
        distances.groupBy("node")
        .agg(F.min(F.struct(*other_cols)).alias("best"))
        .select("node", "best.*")
    )


def _spread_once(
    frontier: DataFrame, visited: DataFrame, edges: DataFrame
) -> DataFrame:
    """Relax the edges leaving ``frontier`` and return the distances that improve."""
    candidates = (
        skew_lookup_join(edges, frontier, ["node"])
        .withColumns(
            {
                "node": F.col("neighbour"),
                "half_hops": F.col("half_hops") + F.col("length"),
            }
        )
        .select(*visited.columns, F.lit(True).alias("offered"))
    )
    # False sorts before true, so a candidate must be strictly better to replace the existing row.
    all_distances = visited.withColumn("offered", F.lit(False)).unionByName(candidates)
    return _best(all_distances).filter("offered").drop("offered")


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build a shortcut edge across each node of degree two, so shortcuts never outnumber nodes."""
    shortcuts = (
        edges.groupBy(F.col("node").alias("via"))
        .agg(
            F.min("neighbour").alias("node"),
            F.max("neighbour").alias("neighbour"),
            F.sum("length").alias("length"),
            F.count("*").alias("degree"),
        )
        .filter((F.col("degree") == 2) & (F.col("node") != F.col("neighbour")))
    )
    return _symmetrize_edges(shortcuts.select("node", "neighbour", "length"))
