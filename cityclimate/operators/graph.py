"""Connected components and multi-source breadth-first search (BFS) on undirected graphs of any size.

Every iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import SaltedJoiner
from cityclimate.storage.scratch import checkpoint, materialize

# Maximum number of Arrow batches of edges that a task processes in one union-find pass.
BATCHES_PER_CHUNK = 200

# Once contraction leaves at most this many edges, a single task processes them to skip the last iterations.
FEW_EDGES = 500_000

# BFS advances two hops in its first job and doubles the hops in each subsequent job, up to this limit.
MAX_HOPS_PER_JOB = 8

# The results of this many jobs are compacted into one table to keep the final query plan small.
_LEVELS_PER_TABLE = 16


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``) once in each direction."""
    return edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _local_roots(edges_df: DataFrame, seed: int, single_task: bool) -> DataFrame:
    """Run union-find within each partition, returning one ``root`` per ``node`` and chunk.

    Edges are partitioned by node, and the root is the member with the smallest hash. All tasks use
    the same hash function, so neighbouring nodes tend to get the same root even across partitions.
    """
    chunk_size = BATCHES_PER_CHUNK

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, chunk_size):
            a, b, a_hash, b_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            _, first_idx, endpoints = np.unique(
                np.concatenate([a_hash, b_hash]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_idx]
            parent = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    # On a single bigint, xxhash64 with a fixed seed is collision-free.
    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash") for endpoint in "ab"
    )
    partitioned_df = (
        symmetrize_edges(edges_df).repartition(1)
        if single_task
        else symmetrize_edges(edges_df).hint("rebalance", "a")
    )
    # Sorting makes the chunks deterministic, so a retried task produces consistent results.
    sorted_df = partitioned_df.sortWithinPartitions("a", "b").select("a", "b", *hashes)
    return sorted_df.mapInArrow(find_roots, "node bigint, root bigint")


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes_df``, labelling each component with the id of one member.

    ``node`` and the edge endpoints ``a`` and ``b`` are bigint ids. Each iteration contracts partition-local
    components, then links the roots that different tasks assigned to the same node. The graph shrinks
    by a constant factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    mappings, single_task = [], False
    while True:
        roots_df = _local_roots(edges_df, len(mappings), single_task)
        contracted_df = checkpoint(
            roots_df.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        mappings.append(
            contracted_df.filter("root = component")
            .select("node", "component")
            .distinct()
        )
        edges_df = contracted_df.filter("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        if not (num_edges := edges_df.count()):
            break
        edges_df = edges_df.distinct()
        single_task = num_edges <= FEW_EDGES
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        parents_df = labels_df.selectExpr("node AS component", "component AS merged")
        labels_df = mapping_df.join(parents_df, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return nodes_df.join(labels_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable non-source node.

    ``sources_df`` lists the sources in its ``node`` column. Ties go to the smallest source. Each job
    advances the BFS by several hops, following only edges that lead to unvisited nodes. Salting
    distributes the edges of high-degree nodes across all tasks.
    """
    directed_df = materialize(
        symmetrize_edges(edges_df).selectExpr("a AS via", "b AS node", "1 AS length")
    )
    joiner = SaltedJoiner(directed_df, "via")
    # Zero-length self-loops carry each node's best result into the next hop.
    active_edges_df = directed_df.union(
        directed_df.selectExpr("node", "node", "0").distinct()
    )
    level_df = sources_df.selectExpr("node", "node AS source", "0 AS hops")
    levels = [level_df.limit(0)]
    depth = 0
    hops_per_job = 2
    while not (frontier_df := level_df.filter(f"hops = {depth}")).isEmpty():
        active_edges_df = materialize(
            joiner.join(
                active_edges_df,
                level_df.select("node"),
                ["node"],
                "left_anti",
                spread_by="via",
            )
        )
        for _ in range(hops_per_job):
            predecessors_df = frontier_df.withColumnRenamed("node", "via")
            paths_df = joiner.join(
                active_edges_df, predecessors_df, ["via"], "inner", spread_by="node"
            )
            shortest_df = paths_df.groupBy("node").agg(
                expr("min(struct(hops + length AS hops, source)) AS best")
            )
            frontier_df = shortest_df.select("node", "best.source", "best.hops")
        level_df = materialize(frontier_df)
        levels = (
            [*levels, level_df]
            if len(levels) < _LEVELS_PER_TABLE
            else [materialize(union_by_name(levels)), level_df]
        )
        depth = depth + hops_per_job
        hops_per_job = min(2 * hops_per_job, MAX_HOPS_PER_JOB)
    return union_by_name(levels)
