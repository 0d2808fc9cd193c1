import random
from itertools import combinations

from pyspark.sql import functions as F

from aforo.operators.components import with_component_summary
from aforo.operators.typos import build_one_edit_edges
from tests.support import table, values


def reference_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def one_edit_apart(first: str, second: str) -> bool:
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted([first, second], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_components_with_long_chain_star_cycles_and_isolated_nodes(spark, either_route):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(160, leaf) for leaf in range(100, 160)]]
    edges += [(170, 170), (171, 172), (172, 171), (171, 172)]
    nodes_df = spark.range(180).selectExpr("id AS node", "id AS name")
    result_df = with_component_summary(
        nodes_df, table(spark, edges, "a long, b long"), F.min("name")
    )
    assert values(result_df) == list(
        enumerate(reference_connected_components(180, edges))
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    samples = {
        (rng.choice("xy"), "".join(rng.choices("ab ñ", k=rng.randint(3, 6))))
        for _ in range(400)
    }
    nodes = [(node, *sample) for node, sample in enumerate(sorted(samples))]
    pairs = [
        (a, b)
        for (a, scope_a, text_a), (b, scope_b, text_b) in combinations(nodes, 2)
        if scope_a == scope_b and one_edit_apart(text_a, text_b)
    ]
    nodes_df = table(spark, nodes, "node long, scope string, text string")
    edges_df = build_one_edit_edges(nodes_df, "scope", "text")
    expected = reference_connected_components(len(nodes), pairs)
    assert 50 < len(set(expected)) < len(nodes) - 50
    assert reference_connected_components(len(nodes), values(edges_df)) == expected
