"""Tests that compare the distributed operators with plain Python reference implementations on random inputs."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from issuemill.analytics.links import find_mention_components
from issuemill.operators import graphs
from issuemill.operators.combine import upsert
from issuemill.operators.quantiles import RANGE_WIDTH, exact_quantiles
from issuemill.operators.sequences import with_previous
from issuemill.operators.series import running_series
from tests.builders import make_dataframe
from tests.comparison import tuples

EDGES_SCHEMA = "source int, target int"


def test_upsert_replaces_all_rows_per_key_and_matches_null_keys(spark):
    target_df = make_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    delta_df = make_dataframe(
        spark, [("a", 5, True), (None, 6, True)], "key string, value int, added boolean"
    )
    assert tuples(upsert(target_df, delta_df, ["key"])) == [
        (None, 6, True),
        ("a", 5, True),
        ("b", 3, None),
    ]


def test_running_series_fills_missing_months(spark):
    rows = [
        ("a", date(2023, 12, 1), 2),
        ("a", date(2024, 2, 1), -3),
        (None, date(2024, 1, 1), 1),
    ]
    flows_df = make_dataframe(spark, rows, "key string, month date, flow int")
    assert tuples(
        running_series(flows_df, ["key"], "month", {"flow": "total"}, "month")
    ) == [
        (None, date(2024, 1, 1), 1, 1),
        ("a", date(2023, 12, 1), 2, 2),
        ("a", date(2024, 1, 1), 0, 2),
        ("a", date(2024, 2, 1), -3, -1),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "wide": [rng.randint(-5 * RANGE_WIDTH, 9 * RANGE_WIDTH) for _ in range(500)],
        "repeated": rng.choices([-1, 0, RANGE_WIDTH - 1, RANGE_WIDTH], k=40),
        "far apart": [-(10**9), 10**9],
        None: [7],
    }
    rows = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter([*values, None]).items()
    ]
    histogram_df = make_dataframe(
        spark, rows, "key string, value bigint, frequency bigint"
    )
    probs = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = {
        key: quantiles
        for key, *quantiles in exact_quantiles(histogram_df, ["key"], probs).collect()
    }
    assert actual == {
        key: pytest.approx(np.quantile(values, [*probs.values()]))
        for key, values in groups.items()
    }


def test_with_previous_finds_rows_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, str(position % 40)]), position)
        for position in range(400)
    ]
    last_seen, expected = {}, {}
    for key, position in rows:
        expected[position], last_seen[key] = last_seen.get(key), position
    lagged_df = with_previous(
        make_dataframe(spark, rows, "key string, at int"), ["key"], ["at"], ["at"]
    )
    assert tuples(lagged_df, "at", "previous.at") == list(expected.items())


def test_find_chain_roots_resolves_roots_and_returns_null_for_cycles(spark):
    long_chain = {node: node + 1 for node in range(40)}
    parents = long_chain | {
        50: 20,
        60: 61,
        61: 62,
        62: 60,
        63: 60,
        64: 63,
        70: 71,
        71: 70,
    }

    def find_root(node: int) -> tuple:
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    roots_df = graphs.find_chain_roots(
        make_dataframe(spark, list(parents.items()), EDGES_SCHEMA)
    )
    assert tuples(roots_df, "source", "root", "hops") == [
        (node, *find_root(node)) for node in parents
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = Random(3)
    path = rng.sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(80), rng.randrange(80)) for _ in range(50)),
        (90, 90),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        tuples(
            graphs.connected_components(make_dataframe(spark, edges * 2, EDGES_SCHEMA))
        )
        == expected
    )


def test_graph_traversal_does_not_broadcast_nodes_or_edges(spark, written_plans):
    schema = "issue_url string, body string"
    issues_df = make_dataframe(
        spark, [("u/1", None), ("u/2", "#1"), ("u/3", None), ("u/4", "#9")], schema
    )
    components_df = find_mention_components(
        issues_df, make_dataframe(spark, [("u/3", "#2")], schema)
    )
    components_df.explain()
    roots_df = graphs.find_chain_roots(
        make_dataframe(spark, [(3, 2), (2, 1)], EDGES_SCHEMA)
    )
    plans = written_plans()
    assert "Join" in plans
    assert "Broadcast" not in plans
    assert tuples(components_df) == [
        ("u/1", "u/1", 3),
        ("u/2", "u/1", 3),
        ("u/3", "u/1", 3),
        ("u/4", "u/4", 1),
    ]
    assert tuples(roots_df, "source", "root", "hops") == [(2, 1, 1), (3, 1, 2)]


def test_page_rank_with_salted_hubs_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 4)
    rng, n_nodes = Random(4), 20
    weights = defaultdict(int, {(0, node): node for node in range(1, n_nodes)})
    for _ in range(30):
        weights[rng.randrange(12), rng.randrange(n_nodes)] += 1
    transitions = np.array(
        [
            [weights.get((src, dst), 0.0) for dst in range(n_nodes)]
            for src in range(n_nodes)
        ]
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(3):
        scores = (
            0.85 * scores @ (transitions / transitions.sum(axis=1, keepdims=True))
            + 0.15 / n_nodes
        )
    edges_df = make_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        f"{EDGES_SCHEMA}, weight bigint",
    )
    assert [
        score
        for _, score in tuples(graphs.page_rank(edges_df, 3, 0.85), "node", "score")
    ] == pytest.approx(scores)
