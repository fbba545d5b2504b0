"""Connected components of a graph of any size and shape.

Each task first contracts the edges in its partition. The partial components are then merged by
alternating the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). These steps never increase the edge count, and a chain of n nodes
takes about log n iterations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from faultline.operators.joins import skew_safe_join
from faultline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` must have non-null ``node`` and ``neighbour`` columns.
    """
    non_loop_edges = edges.select("node", "neighbour").filter("node != neighbour")
    contracted = materialize(_contract_partitions(non_loop_edges.hint("rebalance")))
    while not _is_forest_of_stars(contracted):
        contracted = materialize(_small_star(materialize(_large_star(contracted))))
    return contracted.withColumnRenamed("neighbour", "root")


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with edges from its nodes to their smallest reachable node."""

    # Nested so that it is pickled by value and executors don't need to import this package.
    def contract_partition(batches):
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.chunked_array(
            [batch[col] for col in ("node", "neighbour") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while np.ptp(root[edge_index], axis=0).any():
            np.minimum.at(
                root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        contracted = pa.record_batch({"node": nodes, "neighbour": nodes.take(root)})
        yield contracted.filter(root != np.arange(len(nodes)))

    return edges.mapInArrow(contract_partition, edges.schema)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    return skew_safe_join(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return edges_to_larger.selectExpr(
        "neighbour AS node", "least(node, least) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
        )
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = edges_by_node.agg(
        expr("count(*) > 1 AND bool_or(neighbour < node) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
