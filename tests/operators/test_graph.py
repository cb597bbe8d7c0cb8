"""Tests for connected components and hop distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from remitlake.operators import graph
from remitlake.session import overriding
from tests.support import group_by_key, index_by_key, collect_rows

RNG = random.Random(7)
CHAIN = [
    (f"chain{n + step}", f"{kind}{n}")
    for n in range(500)
    for step in (0, 1)
    for kind in ("cpf", "pps")
]
RING = [(f"ring{(n + step) % 9}", f"arc{n}") for n in range(9) for step in (0, 1)]
STAR = [(f"star{n}", "placeholder") for n in range(900)] * 2
RANDOM_EDGES = [
    (f"é{RNG.randrange(300)}", f"é{RNG.randrange(300)}") for _ in range(400)
]
EDGES = [*CHAIN, *RING, *STAR, *RANDOM_EDGES, ("alone", "own"), ("alone", "own")]


def compute_hop_distances(seed: str) -> dict[str, int]:
    members_by_value = defaultdict(set)
    values_by_member = defaultdict(set)
    for member, shared_value in EDGES:
        members_by_value[shared_value].add(member)
        values_by_member[member].add(shared_value)
    hops, queue = {seed: 0}, [seed]
    for member in queue:
        for shared_value in values_by_member[member]:
            for neighbour in members_by_value.pop(shared_value, set()) - hops.keys():
                hops[neighbour] = hops[member] + 1
                queue.append(neighbour)
    return hops


@pytest.fixture
def holdings(spark):
    return spark.createDataFrame(
        pa.table(list(zip(*EDGES)), names=["member", "shared"])
    )


@pytest.fixture
def count_calls(monkeypatch):
    def spy_on(name: str) -> list:
        calls, original = [], getattr(graph, name)

        def wrapper(*args, **kwargs):
            calls.append(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(graph, name, wrapper)
        return calls

    return spy_on


@pytest.mark.parametrize(
    "batch_rows", ["10000", "1"], ids=["large tasks", "small tasks"]
)
def test_connected_components_are_independent_of_batch_size(
    spark, holdings, batch_rows, count_calls
):
    iterations = count_calls("_renaming")
    with overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        labelled = collect_rows(graph.connected_components(holdings))
    components = [
        {row["member"] for row in rows}
        for rows in group_by_key(labelled, lambda row: row["component"]).values()
    ]
    assert all(
        members == compute_hop_distances(min(members)).keys() for members in components
    )
    unlabelled = {member for member, _ in EDGES} - index_by_key(
        labelled, "member"
    ).keys()
    assert all(len(compute_hop_distances(member)) == 1 for member in unlabelled)
    assert len(iterations) <= 10


def test_nearest_seed_converges_in_few_iterations_on_long_chain(
    spark, holdings, count_calls
):
    seeds = [
        "chain0",
        "chain10",
        "ring4",
        "ring6",
        "star5",
        "star40",
        "é1",
        "é2",
        "no profile",
    ]
    expected = {}
    for seed in seeds:
        for member, hops in compute_hop_distances(seed).items():
            expected[member] = min((hops, seed), expected.get(member, (hops, seed)))

    iterations = count_calls("_spread_once")
    result_df = graph.find_nearest_seed(
        holdings, spark.createDataFrame(pa.table({"member": seeds}))
    )
    actual = {
        name: (row["hops"], row["seed"])
        for name, row in index_by_key(result_df, "member").items()
    }
    assert actual == expected
    assert actual["chain500"] == (490, "chain10")
    assert len(iterations) <= 25


def test_empty_graph_returns_empty_results(holdings):
    empty_df = holdings.limit(0)
    assert graph.connected_components(empty_df).isEmpty()
    assert graph.find_nearest_seed(empty_df, empty_df.select("member")).isEmpty()
