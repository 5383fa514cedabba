"""Test co-mentions, connected components, PageRank and alias groups against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crowdtone.operators.aliases import alias_groups
from crowdtone.operators.graph import connected_components, page_rank
from crowdtone.operators.network import compute_comentions
from crowdtone.plans import network, network_sql
from tests.comparison import run_sql, collect_sorted_tuples
from tests.samples import make_df, tagged


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_exact_page_rank(actual_rows, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system_matrix = np.eye(len(nodes)) - 0.85 * weights / weights.sum(0)
    expected_ranks = np.linalg.solve(
        system_matrix, np.full(len(nodes), 0.15 / len(nodes))
    )
    assert [row[:3] for row in actual_rows] == list(
        zip(nodes, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in actual_rows] == pytest.approx(
        expected_ranks, rel=1e-7, abs=0
    )


@pytest.mark.parametrize("long_list", [256, 4, 1])
def test_comentions_are_exact_for_any_long_list_threshold(spark, long_list):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(700)]
    org_lists = [["hot", *rng.sample(names[:60], rng.randrange(9))] for _ in range(80)]
    org_lists += [names, names[350:], names[400:410], names[400:410], [], ["alone"]]
    posts = make_df(
        spark, "tagged_posts", [tagged(*post) for post in enumerate(org_lists)]
    )
    post_counts = Counter(name for orgs in org_lists for name in orgs)
    pair_counts = Counter(
        pair for orgs in org_lists for pair in combinations(sorted(orgs), 2)
    )
    assert collect_sorted_tuples(compute_comentions(posts, long_list)) == sorted(
        (
            a,
            b,
            count,
            post_counts[a],
            post_counts[b],
            count / (post_counts[a] + post_counts[b] - count),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_large_entity_list_does_not_cause_pair_explosion(spark):
    names = [f"n{i}" for i in range(100_000)]
    posts = [tagged(1, names, title="all"), tagged(2, ["n1", "n2", "other"])]
    pairs = compute_comentions(make_df(spark, "tagged_posts", posts))
    assert collect_sorted_tuples(pairs) == [("n1", "n2", 2, 2, 2, 1.0)]


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_chains_stars_and_cycles(spark, monkeypatch):
    monkeypatch.setattr("crowdtone.operators.graph._LINKS_PER_TASK", 20)
    rng = random.Random(4)
    chain_nodes = [f"a{i:03d}" for i in range(300)]
    cycle_nodes = rng.sample([f"b{i}" for i in range(300)], 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
    ]
    edges += [("hub", f"c{i}") for i in range(200)] + [("c1", "hub"), ("c1", "c1")]
    edges += [tuple(f"d{n}" for n in rng.sample(range(200), 2)) for _ in range(120)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components = connected_components(make_df(spark, "a string, b string", edges))
    assert collect_sorted_tuples(components) == sorted(
        (node, min(members)) for node, members in expected.items()
    )


def test_page_rank_with_sharded_hub(spark):
    edges = [("hub", f"leaf{i}", 1 + i % 7) for i in range(40)]
    edges += [("leaf1", "leaf2", 9), ("leaf2", "tail", 2), ("x", "y", 3)]
    ranks = page_rank(
        make_df(spark, "a string, b string, weight bigint", edges), edges_per_shard=8
    )
    assert_exact_page_rank(collect_sorted_tuples(ranks), edges)


def test_influence_rank_matches_exact_page_rank(spark, data_dir):
    edges = [
        tuple(row.values())[:3]
        for row in run_sql(network_sql.ENTITY_COMENTIONS, data_dir)
    ]
    assert_exact_page_rank(
        collect_sorted_tuples(network.entity_influence_rank(spark, data_dir)), edges
    )


def test_alias_groups_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    def is_alias_match(a, b):
        same_company = a in aliases and aliases[a] == aliases.get(b)
        return (
            a == b
            or same_company
            or (min(len(a), len(b)) >= 10 and is_one_edit_apart(a, b))
        )

    def get_canonical_name(group):
        return min(group, key=lambda name: (-mentions[name], name))

    rng = random.Random(5)
    aliases = {
        "alt": "Altura",
        "altura": "Altura",
        "galena": "Galena",
        "unused": "Galena",
    }
    random_names = [
        "".join(rng.choices("aA🚀🚀", k=rng.randint(9, 12))) for _ in range(250)
    ]
    mentions = {
        name: rng.randint(1, 3) for name in [*random_names, "ALT", "Altura", "Galena"]
    }
    edges = [
        (a, b)
        for a, b in combinations(mentions, 2)
        if is_alias_match(a.lower(), b.lower())
    ]
    expected = [
        (name, get_canonical_name(group), len(group), sum(map(mentions.get, group)))
        for name, group in sorted(brute_force_components(mentions, edges).items())
    ]
    counts = make_df(spark, "entity string, mentions bigint", list(mentions.items()))
    groups = alias_groups(
        counts, make_df(spark, "company_aliases", list(aliases.items()))
    )
    assert collect_sorted_tuples(groups) == expected


def test_alias_groups_detect_typo_in_very_long_name(spark):
    name = "".join(random.Random(0).choices("abcdefgh", k=50_000))
    counts = make_df(
        spark, "entity string, mentions bigint", [(name, 2), (name[:-9] + name[-8:], 1)]
    )
    groups = alias_groups(counts, make_df(spark, "company_aliases", []))
    assert collect_sorted_tuples(groups, "canonical", "members") == [(name, 2)] * 2
