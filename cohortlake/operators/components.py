"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from cohortlake.sources.scratch import materialize

# Arrow batches of edges held in memory per task: one million edges at the default batch size.
BATCHES_PER_BLOCK = 100


def connected_components(
    input_edges: DataFrame,
    checkpoint_dir: str,
    batches_per_block: int = BATCHES_PER_BLOCK,
) -> DataFrame:
    """Return `(node, component)` for the integer nodes of undirected edges `(left, right)`.

    Each component is labelled with the id of one of its nodes. Nodes with only self-loops are
    omitted. Each iteration contracts every node into a nearby node chosen by a reseeded hash,
    shrinking any graph by a constant factor, so even a long chain takes O(log n) iterations.
    Iterations are materialized under `checkpoint_dir`, which must exist while the result is in use.
    """
    label_maps: list[DataFrame] = []
    edges = materialize(_distinct_edges(input_edges), checkpoint_dir)
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            materialize(
                _pick_labels(edges, len(label_maps), batches_per_block), checkpoint_dir
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "left", label_maps[-1]), "right", label_maps[-1]
        )
        edges = materialize(_distinct_edges(edges), checkpoint_dir)

    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        labels = _relabel_nodes(previous_labels, "component", labels)
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    )
    return edges.where(col("left") != col("right")).select(*endpoints).distinct()


def _pick_labels(edges: DataFrame, seed: int, batches_per_block: int) -> DataFrame:
    """Label each node with the lowest-ranked node reachable within any single block of edges.

    The search always covers direct neighbours, and the whole component once it fits in one block.
    """

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col).alias(f"{node_col}_rank")

    # Nested so that it is pickled by value and executors do not need to import this package.
    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            ]
            endpoints = np.concatenate(columns[:2])
            ranks = np.concatenate(columns[2:])
            # Hashing a single 64-bit value is collision-free, so this indexes the nodes by rank.
            _, first_indices, node_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            parents = np.arange(len(first_indices))
            pairs = node_indices.reshape(2, -1)
            while pairs.size:
                np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                pairs = parents[pairs]
                pairs = pairs[:, pairs[0] != pairs[1]]
            yield pa.record_batch({"node": nodes, "offer": nodes[parents]})

    bigint_edges = edges.select(col("left").cast("bigint"), col("right").cast("bigint"))
    ranked_edges = bigint_edges.select("*", hash_rank("left"), hash_rank("right"))
    candidates = ranked_edges.mapInArrow(label_blocks, "node bigint, offer bigint")
    return candidates.groupBy("node").agg(
        min_by("offer", hash_rank("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        col("node").alias(node_col), col("component").alias("label")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("label", node_col)).select(
        *df.columns
    )
