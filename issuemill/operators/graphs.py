"""Graph algorithms as iterative joins and aggregations over an edge list with ``source`` and ``target`` columns.

A node's neighbours are never collected in one place. Every iteration is checkpointed to the shared scratch directory,
so losing an executor requires recomputing at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from issuemill.operators.combine import lookup_join, with_shuffle_hint, union_all
from issuemill.sources.scratch import Slot, materialize, materialize_with_metrics

EDGES_PER_SALT = 250_000


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``hops`` by following each node's single outgoing edge. Both are null if a cycle is reached.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n edges takes log2(n) iterations.
    Every iteration resolves at least one node while acyclic chains remain; if it resolves none, only cycles are left.
    """
    checkpoint = Slot(edges.sparkSession)
    unfinished_count = count_if(~col("finished"))
    first_hop = {
        "root": col("target"),
        "hops": lit(1).cast("bigint"),
        "finished": lit(False),
    }
    state, remaining = checkpoint.store(edges.withColumns(first_hop), unfinished_count)
    previous_remaining = None
    while remaining not in (0, previous_remaining):
        next_hops = state.select(
            col("source").alias("root"),
            struct("root", "hops", "finished").alias("onward"),
        )
        advanced = lookup_join(
            state.filter(~col("finished")), with_shuffle_hint(next_hops), "root"
        ).select(
            "source",
            "target",
            coalesce("onward.root", "root").alias("root"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.finished", lit(True)).alias("finished"),
        )
        previous_remaining = remaining
        state, remaining = checkpoint.store(
            union_all([state.filter("finished"), advanced]), unfinished_count
        )
    return state.select(
        "source",
        "target",
        *(when(col("finished"), col(name)).alias(name) for name in ("root", "hops")),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). These steps shorten long paths geometrically and never increase the edge count.
    """
    checkpoint = Slot(edges.sparkSession)
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("neighbour"),
    )
    current_edges, changed_count = checkpoint.store(
        oriented_edges.distinct(), count("*")
    )
    while changed_count:
        current_edges, _ = checkpoint.store(_large_star(current_edges), count("*"))
        current_edges, changed_count = checkpoint.store(
            _small_star(current_edges), count_if("moved")
        )
    return current_edges.select("node", col("neighbour").alias("component"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return with_shuffle_hint(
        edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "neighbour")
    return lookup_join(edges, min_neighbours, "neighbour").select(
        "node",
        coalesce("smallest", "neighbour").alias("neighbour"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that neighbour."""
    needs_relink = col("neighbour") != col("smallest")
    relinked = lookup_join(edges, _smallest_neighbours(edges), "node", "inner").select(
        when(needs_relink, col("neighbour")).otherwise(col("node")).alias("node"),
        col("smallest").alias("neighbour"),
        (col("moved") | needs_relink).alias("moved"),
    )
    return relinked.groupBy("node", "neighbour").agg(bool_or("moved").alias("moved"))


def page_rank(edges: DataFrame, iteration_count: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``score`` and ``weight_in``.

    ``edges`` must have one ``weight`` per source-target pair. A score is the sum of incoming contributions plus a
    uniform base that brings the total to 1, accounting for both teleportation and dangling nodes. Edges are partitioned
    once and cached; only scores are shuffled. Edges of high out-degree nodes are salted across several partitions.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_with_metrics(_degrees(edges), count("*"))
    transitions = (
        _salted_edges(edges, nodes, damping)
        .repartition("source", "salt")
        .sortWithinPartitions("source", "salt")
    )
    transitions.persist()
    checkpoint = Slot(edges.sparkSession)
    inflows, total_inflow = nodes.select("node", "salts", lit(0.0).alias("inflow")), 0.0

    def compute_score():
        return coalesce("inflow", lit(0.0)) + (1 - total_inflow) / max(node_count, 1)

    try:
        for _ in range(iteration_count if node_count else 0):
            salted_inflows = inflows.select(
                col("node").alias("source"),
                explode(sequence(lit(1), "salts")).alias("salt"),
                "inflow",
            )
            next_inflows = (
                transitions.join(salted_inflows, ["source", "salt"], "left")
                .groupBy(
                    col("target").alias("node"), col("target_salts").alias("salts")
                )
                .agg(F.sum(compute_score() * col("share")).alias("inflow"))
            )
            inflows, total_inflow = checkpoint.store(next_inflows, F.sum("inflow"))
    finally:
        transitions.unpersist()
    return nodes.join(inflows, "node", "left").select(
        "node", compute_score().alias("score"), "weight_in"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", posexplode(array("source", "target")).alias("end", "node")
    )
    is_source = col("end") == 0
    return endpoints.groupBy("node").agg(
        F.sum(when(is_source, col("weight"))).alias("weight_out"),
        F.sum(when(is_source, 0).otherwise(col("weight"))).alias("weight_in"),
        (floor(count_if(is_source) / EDGES_PER_SALT) + 1).alias("salts"),
    )


def _salted_edges(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return each edge with its salt, its target's salt count and its damped share of the source's score."""
    sources = nodes.select(col("node").alias("source"), "weight_out", "salts")
    targets = nodes.select(
        col("node").alias("target"), col("salts").alias("target_salts")
    )
    return lookup_join(lookup_join(edges, sources, "source"), targets, "target").select(
        "source",
        (pmod(xxhash64("target"), "salts") + 1).alias("salt"),
        "target",
        "target_salts",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
