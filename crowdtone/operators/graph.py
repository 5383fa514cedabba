"""Connected components and PageRank on DataFrames of undirected edges."""

import math
from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from crowdtone.operators.hot_keys import join_lookup_table, with_group_aggregates
from crowdtone.session import materialize, materialize_as_table, get_shuffle_partitions

Node = str | int

# Local contraction: target edges per task, and the node count at which a task flushes its state.
_LINKS_PER_TASK = 250_000
_MAX_CONTRACTION_NODES = 500_000

# PageRank: maximum edges of one node per shard, and minimum edges that justify another task.
_EDGES_PER_SHARD = 200_000
_EDGES_PER_TASK = 100_000

_STEPS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest reachable node.

    Nodes are strings or integers, and self-loops are ignored. Uses the large-star and small-star
    operations of Kiveris et al. (Connected Components in MapReduce and Beyond, 2014), which in
    practice converge in a logarithmic number of iterations, even on path graphs. Each task also
    contracts its edges locally between iterations to speed up convergence.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        # A checkpoint would retain Spark's size estimate, which is squared by every self-join here.
        links = materialize_as_table(links)
        # Larger partitions contract more edges locally, so fewer iterations are needed.
        coalesced = links.coalesce(links.count() // _LINKS_PER_TASK + 1)
        links = materialize_as_table(
            coalesced.mapInArrow(_contract_local_edges, links.schema).distinct()
        )
        if _is_star_forest(links):
            break
        links = _small_star(_large_star(links))
    roots = links.selectExpr("parent AS node", "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Compute `neighbours`, `strength` and `rank` per `node` of the edges (`a`, `b`, `weight`).

    Ranks sum to 1. Iteration stops once no rank's relative change exceeds `tolerance`. The random
    walk on an undirected graph has real eigenvalues, so Chebyshev acceleration applies: it needs
    under a third of the steps of power iteration, each a single shuffle. Nodes with more than
    `edges_per_shard` edges are sharded across tasks, at the cost of a second shuffle.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    directed_edges = materialize(edges).selectExpr(
        "stack(2, a, b, b, a) AS (name, other)", "weight"
    )
    nodes = materialize(
        directed_edges.groupBy("name")
        .agg(
            expr("count(*) AS neighbours"),
            expr("sum(weight) AS strength"),
            expr(f"int(ceil(count(*) / {edges_per_shard})) AS shards"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    num_nodes, num_edges, max_shards = nodes.selectExpr(
        "count(*)", "coalesce(sum(neighbours), 0)", "max(shards)"
    ).first()
    # Sizes are known and high-degree nodes are sharded, so adaptive query execution would only add
    # overhead. A separate session isolates these settings from other queries.
    isolated_session = edges.sparkSession.newSession()
    isolated_session.conf.set("spark.sql.adaptive.enabled", False)
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession), num_edges // _EDGES_PER_TASK + 2
    )
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    transitions = materialize_as_table(
        _build_transitions(directed_edges, nodes), isolated_session
    )

    state = transitions.filter("node = target").selectExpr(
        "node",
        "own_shards AS shards",
        f"try_divide(1D, {num_nodes}) AS rank",
        "0D AS previous",
    )
    factors = _chebyshev_factors(damping)
    while num_nodes:
        for factor in islice(factors, _STEPS_PER_CHECKPOINT):
            state = _page_rank_step(
                state, transitions, damping, num_nodes, factor, sharded=max_shards > 1
            )
        state = materialize(state)
        if state.filter(f"abs(rank - previous) > {tolerance}D * rank").isEmpty():
            break
    return nodes.join(state, "node").selectExpr(
        "name AS node", "neighbours", "strength", "rank"
    )


def _chebyshev_factors(damping: float) -> Iterator[float]:
    factor = 1.0
    for step in count(1):
        # Rounded factors soon repeat, which lets Spark reuse its generated code.
        yield math.ceil(factor * 1000) / 1000
        factor = 1 / (1 - damping**2 * (0.5 if step == 1 else factor / 4))


def _build_transitions(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the transition table: the `share` of its rank that each node sends to each `target`.

    Every node also gets a zero-weight self-loop that carries its state to the next step. Each step
    therefore reads the state only once, and steps can be chained without doubling the query plan.
    """
    targets = nodes.selectExpr("name AS other", "node AS target")
    indexed = join_lookup_table(
        join_lookup_table(directed_edges, nodes, ["name"]), targets, ["other"]
    )
    out_edges = indexed.selectExpr(
        "node",
        "pmod(hash(target), shards) AS shard",
        "target",
        "weight / strength AS share",
    )
    self_loops = nodes.selectExpr(
        "node", "0 AS shard", "node AS target", "0D AS share", "shards AS own_shards"
    )
    return out_edges.unionByName(self_loops, allowMissingColumns=True)


def _page_rank_step(
    state: DataFrame,
    transitions: DataFrame,
    damping: float,
    num_nodes: int,
    factor: float,
    sharded: bool,
) -> DataFrame:
    """Run one PageRank iteration, extrapolating from the `previous` ranks by `factor`."""
    join_keys = ["node"]
    if sharded:
        state = state.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        join_keys.append("shard")
    updated_rank = f"{(1 - damping) / num_nodes}D + {damping}D * sum(rank * share)"
    previous_rank = "max(if(node = target, previous, NULL))"
    return (
        state.hint("shuffle_hash")
        .join(transitions, join_keys)
        .groupBy("target")
        .agg(
            expr("max(if(node = target, shards, NULL))"),
            expr(f"{previous_rank} + {factor}D * ({updated_rank} - {previous_rank})"),
            expr("max(if(node = target, rank, NULL))"),
        )
        .toDF("node", "shards", "rank", "previous")
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find within a partition, linking each node to its smallest connected node."""
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.get(node)) is not None:
            grandparent = parents.get(parent, parent)
            parents[node] = grandparent
            node = grandparent
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        links = pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
        parents.clear()
        return links

    for batch in batches:
        for node, parent in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted((find_root(node), find_root(parent)))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _MAX_CONTRACTION_NODES:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles = links.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
    unconverged = expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    return roles.groupBy("node").agg(unconverged).filter("unsettled").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = links.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, node)"
    )
    relinked = with_group_aggregates(
        symmetric, "centre", "node", parent=("min", "least(centre, node)")
    )
    return relinked.filter("node > centre").select("node", "parent")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return with_group_aggregates(
        links, "node", "parent", lowest=("min", "parent")
    ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
