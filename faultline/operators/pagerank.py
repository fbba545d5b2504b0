"""Weighted PageRank with a guaranteed error bound.

Dangling nodes (those without outgoing edges) distribute their mass uniformly, as the random jump
does. The scores are therefore proportional to the solution of
``mass = 1 + damping * inflow(mass)``, in which connected components are independent. If an
iteration changes no mass by more than ``e``, every mass has a relative error of at most ``e``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from faultline.operators.components import connected_components
from faultline.operators.joins import skew_safe_join, split_by_key_size
from faultline.workspace import materialize


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    max_edges_per_task: int = 200_000,
) -> DataFrame:
    """Return the ``score`` of each ``node``, within a relative ``tolerance``. Scores sum to 1.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. A component with at most
    ``max_edges_per_task`` edges is solved in a single task; larger ones take a join per iteration.
    """
    edges = materialize(edges)
    roots = connected_components(
        edges.selectExpr("source AS node", "target AS neighbour")
    )
    with_roots = skew_safe_join(
        edges, roots.withColumnRenamed("node", "source"), "source", "left"
    )
    small_df, large_df = split_by_key_size(
        with_roots.withColumn("root", coalesce("root", "source")),
        ["root"],
        max_edges_per_task,
    )
    # Halve the tolerance, since normalizing the masses can double their error.
    masses = _solve_in_tasks(small_df, damping, tolerance / 2)
    if large_df is not None:
        masses = masses.unionByName(_solve_by_joins(large_df, damping, tolerance / 2))
    masses = materialize(masses)
    total_mass = masses.agg(F.sum("mass")).scalar()
    return masses.select("node", (col("mass") / total_mass).alias("score"))


def _solve_in_tasks(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need to import this package.
    def solve_batches(batches):
        for batch in batches:
            sources, targets, weights = batch["edges"].flatten().flatten()
            nodes = pa.concat_arrays([sources, targets]).dictionary_encode()
            source, target = nodes.indices.to_numpy().reshape(2, -1)
            transition = (
                damping * weights.to_numpy() / np.bincount(source, weights)[source]
            )
            prev_mass = 0
            mass = np.ones(len(nodes.dictionary))
            while np.abs(mass - prev_mass).max() > tolerance:
                prev_mass = mass
                mass = 1 + np.bincount(target, transition * mass[source], len(mass))
            yield pa.record_batch({"node": nodes.dictionary, "mass": mass})

    edge = struct("source", "target", "weight")
    components = edges.groupBy("root").agg(collect_list(edge).alias("edges"))
    return components.mapInArrow(
        solve_batches, f"node {dict(edges.dtypes)['source']}, mass double"
    )


def _solve_by_joins(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = materialize(
        skew_safe_join(edges, out_weights, "source").selectExpr(
            "source AS node", "target", f"{damping}D * weight / outflow AS share"
        )
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    masses = nodes.withColumn("mass", lit(1 / (1 - damping)))
    while True:
        contributions = skew_safe_join(transitions, masses, "node").selectExpr(
            "target", "share * mass", "0"
        )
        masses = materialize(
            masses.selectExpr("node", "1D AS inflow", "mass AS before")
            .union(contributions)
            .groupBy("node")
            .agg(
                F.sum("inflow").alias("mass"),
                expr("abs(sum(inflow - before)) AS change"),
            )
        )
        if masses.filter(col("change") > tolerance).isEmpty():
            return masses.drop("change")
