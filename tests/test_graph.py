"""Tests for graph algorithms on chains, hubs and cycles against brute-force results."""

import random
from itertools import pairwise

import pytest

from airtally.operators import graph
from airtally.plans.payers import unpaid_delivery_reach
from airtally.schema import Stage
from airtally.storage import list_child_names
from airtally.workspace import get_shared_folder
from tests.builders import make_df, record
from tests.compare import collect_sorted_rows


def make_edge_df(spark, edges):
    return make_df(spark, "src string, dst string", edges)


def test_connected_components_on_chain_star_and_pair(spark):
    chain = [f"chain-{i:04}" for i in range(1500)]
    spokes = [f"spoke-{i:03}" for i in range(300)]
    edges = [
        *pairwise(chain),
        *((spoke, "the-hub") for spoke in spokes),
        ("b", "a"),
        ("a", "b"),
    ]
    expected = sorted(
        (node, min(component), len(component))
        for component in (chain, [*spokes, "the-hub"], ["a", "b"])
        for node in component
    )
    assert (
        collect_sorted_rows(graph.connected_components(make_edge_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_nearest_sources_breaks_distance_ties_by_smallest_id(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(graph, "fits_broadcast", lambda _: is_small)
    edges = [
        *pairwise(["z", "1", "2", "3", "a"]),
        ("2", "4"),
        ("4", "5"),
        ("2", "5"),
        ("x", "y"),
    ]
    sources_df = make_df(spark, "node string", [("z",), ("a",), ("a",), ("alone",)])
    reachable_df = graph.nearest_sources(
        graph.symmetrize_edges(make_edge_df(spark, edges)), sources_df
    )
    assert collect_sorted_rows(reachable_df) == [
        ("1", 1, "z"),
        ("2", 2, "a"),
        ("3", 1, "a"),
        ("4", 3, "a"),
        ("5", 3, "a"),
        ("a", 0, "a"),
        ("alone", 0, "alone"),
        ("z", 0, "z"),
    ]


def test_traversal_has_no_depth_limit_and_retains_one_table(spark, monkeypatch):
    monkeypatch.setattr(graph, "fits_broadcast", lambda _: False)
    chain = [f"{i:02}" for i in range(25)]
    edges_df = graph.symmetrize_edges(
        make_edge_df(spark, [*pairwise(chain), ("x", "y")])
    )
    initial_folder_count = len(list_child_names(spark, get_shared_folder(spark)))
    reachable_df = graph.nearest_sources(
        edges_df, make_df(spark, "node string", [("00",)])
    )
    assert collect_sorted_rows(reachable_df) == [
        (node, int(node), "00") for node in chain
    ]
    assert (
        len(list_child_names(spark, get_shared_folder(spark)))
        == initial_folder_count + 1
    )


def test_traversal_excludes_nodes_with_degree_over_100(spark, data_folder):
    def make_payments(payer, count):
        phone_numbers = ["suspect", *(f"{payer}-{i}" for i in range(count - 1))]
        return [
            record(Stage.PAYMENT, phoneno=number, payphoneno=payer)
            for number in phone_numbers
        ]

    unpaid = record(orderid="unpaid", phoneno="suspect")
    data_dir = data_folder(
        [unpaid, *make_payments("family", 100), *make_payments("shop", 101)]
    )
    reachable = {
        phoneno
        for phoneno, _, _ in collect_sorted_rows(unpaid_delivery_reach(spark, data_dir))
    }
    assert reachable == {"suspect", "family", *(f"family-{i}" for i in range(99))}


def test_page_rank_matches_reference_power_iteration(spark):
    rng = random.Random(5)
    edges = {(f"n{rng.randrange(25)}", f"n{rng.randrange(30)}") for _ in range(70)}
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(10):
        contributions = dict.fromkeys(nodes, 0.0)
        for node in nodes:
            targets = [dst for src, dst in edges if src == node] or nodes
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = graph.page_rank(
        make_edge_df(spark, 2 * list(edges)), iterations=10, damping=0.85
    )
    assert dict(collect_sorted_rows(ranks_df.select("node", "score"))) == pytest.approx(
        scores, rel=1e-12
    )
