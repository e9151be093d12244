"""Connected components by repeated contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from stakemap.operators.joins import null_safe_join
from stakemap.sources.scratch import IterationMaterializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    In each iteration, every node picks the node with the smallest hash within two hops as its
    leader, and nodes with the same leader are merged. A star of any size takes one iteration, and a
    long chain takes O(log n). Each component is identified by one of its nodes.
    """
    leader_mappings = []
    materializer = IterationMaterializer(edges.sparkSession)
    edges = materializer.advance(_to_undirected(edges))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_find_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materializer.advance(
            _to_undirected(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leader_mappings[-1]),
                    "b",
                    leader_mappings[-1],
                )
            )
        )
    materializer.close()

    # Resolve the mappings in reverse so each join is bounded by the size of its iteration.
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _replace_with_leaders(leaders, "component", components)
    return components


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labelled = df.withColumn("component", col(node_column))
    return _replace_with_leaders(labelled, "component", connected_components(edges))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoint_exprs = [
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in ("node", "other")
    ]
    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    one_hop_min = bidirectional_edges.groupBy("other").agg(
        expr(f"min(least({', '.join(endpoint_exprs)})) AS best")
    )
    return (
        null_safe_join(bidirectional_edges, one_hop_min, ["other"])
        .groupBy("node")
        .agg(expr("min(best).node AS component"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leaders = leaders.selectExpr(f"node AS {column}", "component AS _leader")
    joined = null_safe_join(df, leaders, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
