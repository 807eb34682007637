"""Connected components and reachability in a logarithmic number of iterations.

Each iteration is materialized in shared scratch space to truncate plans and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.keyed import join_aggregate
from heatline.operators.routing import union_all
from heatline.scratch import materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to its ``component`` representative.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node merges into the
    one with the lowest hash among itself and its neighbours, until no edges remain.
    """
    mappings = []
    edges, n_edges = _materialize_symmetric_edges(edges)
    while n_edges or not mappings:
        salt = len(mappings)
        min_hash_node = f"IF(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b)"
        representative = F.expr(
            f"min_by({min_hash_node}, least(xxhash64(a, {salt}), xxhash64(b, {salt})))"
        )
        mapping = edges.groupBy(F.col("a").alias("node")).agg(
            representative.alias("component")
        )
        mappings.append(mapping)
        contracted = edges.where("a < b")
        for endpoint in ("a", "b"):
            contracted = join_aggregate(
                contracted, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges, n_edges = _materialize_symmetric_edges(contracted)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = join_aggregate(
            mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a live source. The result may contain duplicates.

    ``edges`` has ``source``, ``target`` and ``is_live``, with at most one edge per source. Each
    iteration marks the targets of live edges and collapses two hops into one (pointer jumping).
    """
    edges, n_live = materialize_with_count(edges, "links", F.col("is_live"))
    reached = [_get_live_targets(edges)]
    while n_live:
        frontier = (
            reached[-1].distinct().selectExpr("node AS source", "true AS is_woken")
        )
        # Skip live edges as second hops: their targets are reached from their own source.
        next_hops = edges.where("NOT is_live").selectExpr(
            "source AS target", "target AS beyond"
        )
        two_hop_edges = (
            edges.join(next_hops, "target")
            .join(frontier, "source", "left")
            .selectExpr(
                "source",
                "beyond AS target",
                "is_live OR is_woken IS NOT NULL AS is_live",
            )
        )
        edges, n_live = materialize_with_count(two_hop_edges, "links", F.col("is_live"))
        reached.append(_get_live_targets(edges))
    return union_all(*reached)


def _materialize_symmetric_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    symmetric_edges = edges.where("a != b").selectExpr(both_directions).distinct()
    return materialize_with_count(symmetric_edges, "links", F.lit(True))


def _get_live_targets(edges: DataFrame) -> DataFrame:
    return edges.where("is_live").selectExpr("target AS node")
