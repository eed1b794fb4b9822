"""Graph traversals implemented as iterative joins. They run to convergence, with no iteration limit.

Each pass is checkpointed to the shared scratch directory, so losing an executor costs at most one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.lookup import Lookup, attach, attach_by_shuffle
from claimsift.sources.scratch import materialize, scratch_path, scratch_scope

PASSES_BEFORE_PATH_COMPRESSION = 16
# Broadcasts go through the driver, which would otherwise collect every node of the graph over many passes.
MAX_BROADCAST_NODES = 5_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected ``(one, other)`` edges.

    Each component is identified by its smallest node. The large-star and small-star steps (Kiveris et al.,
    2014) converge in a logarithmic number of passes and never increase the edge count.
    """
    directed = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    links = materialize(directed.distinct(), "links")
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    roots = links.select("parent", "parent").distinct()
    return links.union(roots).toDF("node", "component")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, depth, origin)`` for nodes reachable from ``origins`` via distinct ``(source, target)`` edges.

    ``depth`` is the shortest path length, and ``origin`` is the smallest origin at that distance.
    Uses breadth-first search. If the graph turns out to be deep, path compression is applied before the
    search continues, so a chain of any length takes a logarithmic number of passes. Each pass writes
    only new or improved paths and releases its intermediate data.
    """
    spark = edges.sparkSession
    edges = edges.selectExpr("source", "target", "1L AS length")
    initial_frontier = origins.selectExpr("node", "0L AS depth", "node AS origin")
    frontier_dirs = [scratch_path(spark, "frontier")]
    read_parquet = spark.read.schema(initial_frontier.schema).parquet
    initial_frontier.write.parquet(frontier_dirs[0])
    while not (frontier := read_parquet(frontier_dirs[-1])).isEmpty():
        known_paths = read_parquet(*frontier_dirs)
        if len(frontier_dirs) == PASSES_BEFORE_PATH_COMPRESSION:
            edges = _compress_paths(edges)
            frontier = known_paths
        frontier_dirs.append(scratch_path(spark, "frontier"))
        with scratch_scope(spark):
            _relax_edges(frontier, edges, known_paths).write.parquet(frontier_dirs[-1])
    return _select_shortest_paths(read_parquet(*frontier_dirs)).selectExpr(
        "node", "int(depth) AS depth", "origin"
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(F.expr("min(struct(depth, origin)) AS best"))
        .select("node", "best.*")
    )


def _relax_edges(
    frontier: DataFrame, edges: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Return new or improved paths one edge past the frontier. Only known paths to the reached nodes are joined."""
    frontier_lookup = Lookup(["source"], frontier.withColumnRenamed("node", "source"))
    reached = _join_nodes(edges, frontier_lookup, spread_by="target", how="inner")
    candidates = materialize(
        _select_shortest_paths(
            reached.selectExpr("target AS node", "depth + length AS depth", "origin")
        ),
        "offers",
    )
    existing = _join_nodes(
        known_paths,
        Lookup(["node"], candidates.select("node")),
        spread_by="depth",
        how="left_semi",
    )
    existing = existing.selectExpr(
        "node AS rival", "struct(depth, origin) AS path"
    ).hint("merge")
    return candidates.join(
        existing, F.expr("node = rival AND path <= (depth, origin)"), "left_anti"
    )


def _join_nodes(df: DataFrame, nodes: Lookup, spread_by: str, how: str) -> DataFrame:
    join = attach if nodes.table.count() <= MAX_BROADCAST_NODES else attach_by_shuffle
    return join(df, nodes, spread_by=spread_by, how=how)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Move edge sources back past nodes with in-degree 1 by pointer jumping, doubling the hop length each pass."""
    max_path_length = edges.count()
    while True:
        sole_predecessors = (
            edges.groupBy("target")
            .agg(
                F.count("*").alias("ways"),
                F.min("source").alias("before"),
                F.min("length").alias("extra"),
            )
            .filter("ways = 1")
            .selectExpr("target AS source", "before", "extra")
        )
        compressed = (
            attach_by_shuffle(
                edges, Lookup(["source"], sole_predecessors), spread_by="target"
            )
            .withColumns(
                {
                    "source": F.coalesce("before", "source"),
                    "length": F.expr("length + coalesce(extra, 0)"),
                }
            )
            # Edges that wrap around a cycle cannot be on a shortest path.
            .filter(f"source != target AND length <= {max_path_length}")
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                F.expr("any(before IS NOT NULL) AS moved"),
            )
        )
        compressed = materialize(compressed, "edges")
        edges = compressed.drop("moved")
        if compressed.filter("moved").isEmpty():
            return edges


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    grandparents = Lookup(
        ["parent"], _get_min_parents(links).withColumnRenamed("node", "parent")
    )
    relinked = attach(links, grandparents, spread_by="node").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )
    return materialize(relinked.distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's link to its smallest parent, and link its other parents to that parent."""
    relinked = attach(
        links, Lookup(["node"], _get_min_parents(links)), spread_by="parent"
    ).selectExpr("IF(parent = smallest, node, parent) AS node", "smallest AS parent")
    return materialize(relinked.distinct(), "links")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
