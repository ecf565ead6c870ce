import random
from collections import defaultdict

from modulelake.operators.graphs import connected_components, resolve_chains
from tests.support import collect_sorted


def test_connected_components_span_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [("hub", f"spoke {n}") for n in range(300)] + [
        ("", ""),
        ("alone", "alone"),
    ]
    edges += [(str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(250)]
    rng.shuffle(edges)
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(edges, "one STRING, other STRING").repartition(8)
    labels = connected_components(edges_df).collect()
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == len(component_by_node)
    assert set(map(frozenset, actual.values())) == set(component_by_node.values())


def test_resolve_chains_handles_long_chains_and_detects_cycles(spark):
    rng = random.Random(5)
    links = {("long", str(n)): str(n + 1) for n in range(150)}
    links |= {("ring", str(n)): str((n + 1) % 64) for n in range(64)} | {
        ("ring", "tail"): "0"
    }
    links |= {("mixed", str(n)): str(rng.randrange(210)) for n in range(200)}
    links |= {("mixed", "7"): None}

    def follow_chain(module, node):
        visited = []
        while links.get((module, node)) is not None:
            if node in visited:
                return None, None, True
            visited.append(node)
            node = links[module, node]
        return node, len(visited), False

    rows = [(*key, target) for key, target in links.items()]
    links_df = spark.createDataFrame(rows, "module STRING, node STRING, next STRING")
    expected = [(*key, *follow_chain(*key)) for key in sorted(links)]
    assert collect_sorted(resolve_chains(links_df, ["module"])) == expected
