"""Iterative graph algorithms over an edge table with ``src`` and ``dst`` columns.

Intermediate results are materialized as tables. This truncates lineage, tolerates executor loss,
and gives each join two plain scans, so Spark can broadcast a small side or split a hub's partition
with an adaptive skew join. Only the result table is retained.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.sizing import fits_broadcast
from airtally.sinks.batch_tables import BatchTable
from airtally.workspace import materialize, scratch_folder

HOPS_PER_STEP = 6
STEPS_BEFORE_NARROWING = 2


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge followed by its reverse."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def remove_hubs(
    edges: DataFrame, max_degree: int, scratch: str | None = None
) -> DataFrame:
    """Remove nodes whose degree exceeds ``max_degree``. Edges must be distinct and symmetric."""
    degrees = edges.groupBy(F.col("src").alias("hub")).count()
    hubs = materialize(
        degrees.filter(F.col("count") > max_degree).select("hub"), "hubs", scratch
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(hubs.toDF(endpoint), endpoint, "left_anti")
    return edges


def connected_components(
    edges: DataFrame, result_folder: str | None = None
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest member) and ``component_size``.

    Each iteration draws a new pseudo-random ranking and merges nodes that share the same top-ranked
    node within two hops (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
    Local Contractions"). The graph shrinks geometrically, so a path of n edges takes about
    log n iterations. The result is written under ``result_folder`` (default: the shared folder).
    """
    with scratch_folder(edges.sparkSession) as scratch:
        leader_mappings = []
        edges = _simplify_edges(edges, scratch)
        while not leader_mappings or not edges.isEmpty():
            leaders = _elect_two_hop_leaders(edges, len(leader_mappings), scratch)
            leader_mappings.append(leaders)
            relabelled = edges.join(leaders.toDF("src", "src_leader"), "src").join(
                leaders.toDF("dst", "dst_leader"), "dst"
            )
            contracted = relabelled.selectExpr("src_leader AS src", "dst_leader AS dst")
            edges = _simplify_edges(contracted, scratch)

        members = materialize(
            reduce(_propagate_leaders, reversed(leader_mappings)), "members", scratch
        )
        components = members.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
        labelled = members.join(
            materialize(components, "sizes", scratch), "leader"
        ).drop("leader")
        return materialize(labelled, "components", result_folder)


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``edges`` must be symmetric with hubs removed; ties go to the smallest source. Runs multi-source
    breadth-first search until the frontier is empty. Several hops share one edge shuffle and one
    table write. Long searches prune the graph to the components that contain the frontier.
    """
    spark = edges.sparkSession
    with scratch_folder(spark) as scratch:
        steps = BatchTable(
            spark, f"{scratch}/steps", "node string, hops int, source string"
        )
        steps.write(
            sources.distinct().selectExpr("node", "0 AS hops", "node AS source"), 0
        )
        for step in count():
            hops = step * HOPS_PER_STEP
            # Any previously visited neighbour of the frontier is in one of the last two levels.
            visited = steps.read([step]).filter(f"hops >= {hops - 1}")
            frontier = visited.filter(f"hops = {hops}")
            if frontier.isEmpty():
                return materialize(steps.read().drop("batch_id"), "nearest-sources")
            if step == STEPS_BEFORE_NARROWING and not fits_broadcast(edges):
                edges = _components_around(frontier, edges, scratch)
            neighbours = F.broadcast(edges) if fits_broadcast(edges) else edges
            for level in range(hops, hops + HOPS_PER_STEP):
                visited = _expand_frontier(visited, neighbours, level)
            steps.write(visited.filter(f"hops > {hops}"), step + 1)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score`` after ``iterations``.

    Each iteration gives all nodes the same base score (teleportation plus dangling-node mass)
    and propagates the rest along the edges. The final score is therefore a weighted sum of flows,
    where flow k is the mass remaining after k hops, starting from one unit per node. Flow k only
    covers the endpoints of k-hop paths, so the joins shrink instead of processing every node.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        return materialize(
            _compute_page_rank(edges, iterations, damping, scratch), "ranks"
        )


def _compute_page_rank(
    edges: DataFrame, iterations: int, damping: float, scratch: str
) -> DataFrame:
    edges = materialize(edges.distinct(), "edges", scratch)
    endpoints = edges.selectExpr(
        "stack(2, src, 1, 0, dst, 0, 1) AS (node, leaves, enters)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(leaves) AS out_degree"), F.expr("sum(enters) AS in_degree")
    )
    nodes = materialize(degrees, "nodes", scratch)
    weighted_edges = edges.join(nodes, F.expr("src = node")).selectExpr(
        "src", "dst", f"{damping}D / out_degree AS share", "in_degree > 0 AS is_fed"
    )
    edges = materialize(weighted_edges, "shares", scratch)

    flows = [nodes.selectExpr("node", "1D AS flow")]
    edge_flows = edges.withColumn("flow", F.lit(1.0))
    for _ in range(iterations):
        inflows = edge_flows.groupBy(F.expr("dst AS node")).agg(
            F.expr("sum(flow * share) AS flow")
        )
        flows.append(materialize(inflows, "flow", scratch))
        edge_flows = edges.filter("is_fed").join(flows[-1], F.expr("src = node"))
    all_flows = reduce(
        DataFrame.unionByName,
        (flow.withColumn("moves", F.lit(k)) for k, flow in enumerate(flows)),
    )

    flow_totals = dict(all_flows.groupBy("moves").sum("flow").take(iterations + 1))
    weights = F.lit(_flow_weights(flow_totals, iterations))
    scores = all_flows.groupBy("node").agg(
        F.sum(F.col("flow") * weights[F.col("moves")]).alias("score")
    )
    return nodes.join(scores, "node").select("node", "in_degree", "score")


def _expand_frontier(visited: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Add a level's unvisited neighbours. The input is referenced once, so plans grow linearly."""
    candidates = visited.join(
        edges, F.expr(f"src = node AND hops = {level}"), "left"
    ).selectExpr("source", "stack(2, node, hops, dst, hops + 1) AS (node, hops)")
    nearest = (
        candidates.dropna()
        .groupBy("node")
        .agg(F.expr("min(struct(hops, source)) AS best"))
    )
    return nearest.select("node", "best.*")


def _components_around(nodes: DataFrame, edges: DataFrame, scratch: str) -> DataFrame:
    members = connected_components(edges, scratch)
    active_components = (
        members.join(nodes, "node", "left_semi").select("component").distinct()
    )
    active_nodes = members.join(
        materialize(active_components, "touched", scratch), "component", "left_semi"
    )
    return materialize(
        edges.join(active_nodes, F.expr("src = node"), "left_semi"), "links", scratch
    )


def _flow_weights(flow_totals: dict[int, float], iterations: int) -> list[float]:
    """Return each flow's weight: the base score of the iteration in which it originated.

    Each base score is derived from the earlier ones, since scores always sum to 1.
    """
    base_scores = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * flow_totals.get(k, 0.0)
            for k, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1.0 - propagated) / flow_totals.get(0, 1.0))
    return base_scores


def _simplify_edges(edges: DataFrame, scratch: str) -> DataFrame:
    """Materialize deduplicated, undirected edges without self-loops."""
    undirected = edges.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return materialize(undirected.distinct(), "edges", scratch)


def _elect_two_hop_leaders(edges: DataFrame, seed: int, scratch: str) -> DataFrame:
    def elect_leaders(candidates: DataFrame) -> DataFrame:
        leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
        return materialize(candidates.groupBy("node").agg(leader), "leaders", scratch)

    symmetric = symmetrize_edges(edges)
    one_hop = elect_leaders(
        symmetric.selectExpr("src AS node", "explode(array(src, dst)) AS leader")
    )
    two_hop = symmetric.join(one_hop.toDF("dst", "leader"), "dst").selectExpr(
        "src AS node", "leader"
    )
    return elect_leaders(two_hop.unionByName(one_hop))


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve an earlier iteration's nodes to their final leaders using the later mapping."""
    return earlier.join(later.toDF("leader", "final"), "leader", "left").selectExpr(
        "node", "coalesce(final, leader) AS leader"
    )
