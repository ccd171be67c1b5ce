"""Iterative graph algorithms built from joins and aggregations, with periodic checkpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from loanlake.sources.scratch import checkpoint_dataframe, materialize_to_parquet

STEPS_PER_CHECKPOINT = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.filter("node != neighbour").selectExpr(both_directions).distinct()


def _map_to_leaders(
    df: DataFrame, column: str, leaders: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are unchanged."""
    joined = salted_join(df, leaders.toDF(column, "_next"), [column], hot_keys)
    return joined.withColumn(column, F.coalesce("_next", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component``, where the component label is one of its nodes. Nodes with
    no edge to another node are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is merged into its leader, the node with the lowest hash among
    itself and its neighbours, and the process repeats on the contracted graph. Each new hash
    shrinks the graph by a constant fraction, so a chain of any length takes a logarithmic number
    of rounds. Adjacency lists are never collected.
    """

    def hash_priority(column: str, seed: int) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
        )

    # Write to Parquet to get accurate size statistics. A checkpoint would keep the optimizer's
    # estimate, which compounds with each round's joins until computing it outlasts the round.
    edges = materialize_to_parquet(_symmetrize_edges(edges.toDF("node", "neighbour")))
    rounds: list[tuple[DataFrame, list[int]]] = []
    while not edges.isEmpty():
        # Use each seed twice: a hub merged into its lowest neighbour then absorbs the others.
        seed = len(rounds) // 2
        min_priority = F.least(
            F.min(hash_priority("neighbour", seed)), hash_priority("node", seed)
        )
        leaders = checkpoint_dataframe(
            edges.groupBy("node").agg(min_priority["id"].alias("leader"))
        )
        hot_keys = find_hot_keys(edges, ["node"])
        rounds.append((leaders, hot_keys))
        contracted = _map_to_leaders(
            _map_to_leaders(edges, "node", leaders, hot_keys),
            "neighbour",
            leaders,
            hot_keys,
        )
        edges = materialize_to_parquet(_symmetrize_edges(contracted))
    labels = rounds.pop()[0] if rounds else edges
    for leaders, hot_keys in reversed(rounds):
        labels = _map_to_leaders(leaders, "leader", labels, hot_keys)
    return labels.toDF("node", "component")


def normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Add ``share``, each edge's fraction of its source's total outgoing weight.

    ``edges`` has the columns ``source``, ``target`` and ``weight``.
    """
    with_totals = with_group_aggregates(
        edges, ["source"], ["target"], outgoing=(F.sum, F.col("weight"))
    )
    return with_totals.withColumn("share", F.col("weight") / F.col("outgoing")).drop(
        "outgoing"
    )


def propagate_mass(initial_mass: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Propagate mass along edges and return each ``node`` with its mass per step in ``trail``.

    ``initial_mass`` has every ``node`` and its ``mass`` at step 0. ``edges`` has ``source``,
    ``target`` and ``share``, the fraction of the source's mass sent along the edge.

    Each node gets a zero-weight self-loop that carries its history forward. A step is then one
    join and one aggregation over the previous step, so the query plan grows only linearly.
    """
    self_loops = initial_mass.selectExpr("node", "node AS target", "0D AS share")
    transitions = materialize_to_parquet(
        self_loops.union(edges.select("source", "target", "share"))
    )
    hot_keys = find_hot_keys(transitions, ["node"])
    updated_history = F.expr(
        "array_append(any_value(if(node = target, trail, NULL)) IGNORE NULLS, "
        "sum(element_at(trail, -1) * share)) AS trail"
    )
    nodes = initial_mass.selectExpr("node", "array(double(mass)) AS trail")
    for step in range(1, steps + 1):
        contributions = salted_join(transitions, nodes, ["node"], hot_keys, "inner")
        nodes = contributions.groupBy(F.expr("target AS node")).agg(updated_history)
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            nodes = checkpoint_dataframe(nodes)
    return nodes


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return ``node`` and ``score``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Initial scores are uniform.
    Mass lost to damping or dangling nodes (teleport mass) is redistributed evenly over all nodes.

    Feeding the teleport mass back would reference each iteration's scores twice and double the
    query plan every time. Because it is uniform, it propagates just like the initial distribution,
    so one call to :func:`propagate_mass` suffices. The scores are a weighted sum of its steps,
    where step k is weighted by the mass redistributed k iterations before the end. The weights
    are derived from the total mass at each step.
    """
    edges = checkpoint_dataframe(edges)
    damped_edges = normalize_edge_weights(edges).withColumn(
        "share", F.col("share") * damping
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    mass_history = propagate_mass(
        nodes.withColumn("mass", F.lit(1.0)), damped_edges, iterations
    )
    node_steps = mass_history.select(
        "node", F.posexplode("trail").alias("step", "mass")
    )
    mass_by_step = dict(node_steps.groupBy("step").agg(F.sum("mass")).collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    weighted_mass = F.col("mass") * F.lit(weights)[F.col("step")]
    return node_steps.groupBy("node").agg(F.sum(weighted_mass).alias("score"))
