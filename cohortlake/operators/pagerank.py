"""Weighted PageRank (Page et al., 1999) for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize

ITERATIONS_PER_TABLE = 7


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    checkpoint_dir: str,
) -> DataFrame:
    """Compute PageRank for the non-null ids in `nodes.node` over edges `(source, target, weight)`.

    Scores start uniform and always sum to 1. A dangling node distributes its score over all nodes.
    Intermediate tables are stored in `checkpoint_dir`, which must exist while the result is in use.

    A virtual teleport node with a null id holds the score to be redistributed uniformly. Each
    iteration is therefore one join and one aggregation, with no total to collect in between.
    """
    transitions = materialize(_build_transitions(nodes, edges, damping), checkpoint_dir)
    from_teleport = transitions.where(col("source").isNull())
    scores = from_teleport.select(
        col("target").alias("node"), col("share").alias("score")
    )
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(scores, col("source").eqNullSafe(col("node")))
        new_score = F.sum(col("score") * col("share")).alias("score")
        scores = contributions.groupBy(col("target").alias("node")).agg(new_score)
        if iteration % ITERATIONS_PER_TABLE == 0:
            scores = materialize(scores, checkpoint_dir)
    return scores.where(col("node").isNotNull())


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition weights `(source, target, share)`, including the teleport node's."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = join_aggregate(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    uniform_share = 1 / max(nodes.count(), 1)
    to_nodes = edge_transitions.union(
        nodes.select(lit(None), "node", lit(uniform_share))
    )

    # Any incoming score that a node will not propagate along its edges goes to the teleport node.
    target_out_weights = out_weights.withColumnRenamed("source", "target")
    teleport_probability = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    to_teleport = (
        join_aggregate(to_nodes, target_out_weights, ["target"], "left")
        .groupBy("source")
        .agg(F.sum(col("share") * teleport_probability).alias("share"))
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True)
