"""Nearest-neighbour search over vectors without a cross join.

A sample of the vectors serves as pivots, and every vector is assigned to its nearest pivot's Voronoi
cell. Each query first searches its own cell to get an upper bound on the search radius. It then probes
all other cells whose boundary is within ``radius_factor`` times that radius, with no cap on their number.
A factor of 1 gives exact results. With a smaller factor, the distance to any missed neighbour is at
least that fraction of the distance to the last neighbour returned.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from cityclimate.operators.ordering import top_k_per_group
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

# The number of pivots is capped because they are broadcast.
MAX_PIVOTS = 65_536

# Cells are split into blocks of about this many vectors. A task holds one block in memory at a time.
BLOCK_SIZE = 8_192

# Number of vectors that a task compares with a block, or with the pivots, at once.
_CHUNK = 256


@dataclass(frozen=True)
class _Index:
    """Voronoi index holding the broadcast pivots and the number of blocks per cell."""

    pivots: Broadcast
    blocks: int

    @classmethod
    def of(cls, vectors_df: DataFrame, block_size: int) -> "_Index":
        num_vectors = max(vectors_df.count(), 1)
        num_cells = min(math.isqrt(num_vectors), MAX_PIVOTS)
        sampled_rows = (
            vectors_df.orderBy(xxhash64("name"), "name")
            .select("vector")
            .take(num_cells)
        )
        pivots = vectors_df.sparkSession.sparkContext.broadcast(
            np.array([row.vector for row in sampled_rows])
        )
        return cls(pivots, math.ceil(num_vectors / num_cells / block_size))

    def cells_within(self, radius: Column) -> Column:
        """Return the cell containing ``vector``, followed by the others whose boundary is closer than ``radius``."""
        broadcast_pivots, chunk_size = self.pivots, _CHUNK

        @arrow_udf("array<int>")
        def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            pivots = broadcast_pivots.value
            max_dists = radii.to_numpy()
            sq_norms = (pivots**2).sum(axis=1)
            points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            cell_ids = []
            for start in range(0, len(points), chunk_size):
                scores = sq_norms - 2 * points[start : start + chunk_size] @ pivots.T
                nearest = scores.argmin(axis=1)
                pivot_dists = np.sqrt(
                    np.maximum(
                        sq_norms
                        + sq_norms[nearest, None]
                        - 2 * pivots[nearest] @ pivots.T,
                        1e-30,
                    )
                )
                in_radius = (scores - scores.min(axis=1, keepdims=True)) / (
                    2 * pivot_dists
                ) < max_dists[start : start + chunk_size, None]
                in_radius[np.arange(len(nearest)), nearest] = False
                cell_ids += [
                    np.append(cell_id, np.flatnonzero(mask))
                    for cell_id, mask in zip(nearest, in_radius)
                ]
            return pa.array(cell_ids, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

        return find_cells("vector", radius)

    def search(
        self, queries_df: DataFrame, candidates_df: DataFrame, k: int
    ) -> DataFrame:
        """Return each query's ``k`` nearest candidates from every block of its target ``cell``."""
        chunk_size = _CHUNK

        def search_block(group: pa.Table) -> pa.Table:
            vectors = (
                group["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(group), -1)
            )
            is_query = group["seeking"].to_numpy()
            query_idx = np.flatnonzero(is_query)
            candidate_idx = np.flatnonzero(~is_query)
            num_matches = min(k, len(candidate_idx))
            centred = vectors - np.median(vectors, axis=0)
            block = centred[candidate_idx]
            sq_norms = (centred[candidate_idx] ** 2).sum(axis=1)
            nearest_idx = np.empty((len(query_idx), num_matches), dtype=np.int64)
            for start in range(0, len(query_idx) if num_matches else 0, chunk_size):
                scores = (
                    sq_norms
                    - 2 * centred[query_idx[start : start + chunk_size]] @ block.T
                )
                nearest_idx[start : start + chunk_size] = candidate_idx[
                    np.argpartition(scores, num_matches - 1, axis=1)[:, :num_matches]
                ]
            left = np.repeat(query_idx, num_matches)
            right = nearest_idx.ravel()
            distance = np.linalg.norm(vectors[left] - vectors[right], axis=1)
            names = group["name"]
            return pa.table(
                {
                    "name": names.take(left),
                    "match": names.take(right),
                    "distance": distance,
                }
            )

        block_id = pmod(F.hash("name"), lit(self.blocks))
        all_blocks = explode(sequence(lit(0), lit(self.blocks - 1)))
        common_cols = ["cell", "name", "vector"]
        union_df = queries_df.select(
            *common_cols,
            lit(True).alias("seeking"),
            all_blocks.alias("block"),
            block_id.alias("turn"),
        ).union(candidates_df.select(*common_cols, lit(False), block_id, all_blocks))
        grouped = union_df.groupBy("cell", "block", "turn")
        return grouped.applyInArrow(
            search_block, "name string, match string, distance double"
        )


def similar_vectors(
    points_df: DataFrame,
    k: int,
    radius_factor: float = 0.7,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each point's ``k`` nearest other points as ``name``, ``rank``, ``match`` and exact ``distance``.

    ``points_df`` has a unique ``name`` and a ``vector`` of doubles. Identical vectors are queried once and
    at most ``k + 1`` of them are indexed, so many duplicates cost no more to search than a few.
    """
    num_matches = k + 1
    candidates_df = checkpoint(
        top_k_per_group(points_df, ["vector"], ["name"], num_matches)
    )
    index = _Index.of(candidates_df.filter("rank = 1"), block_size)
    indexed_df = checkpoint(
        candidates_df.withColumn("cell", index.cells_within(lit(0.0))[0])
    )
    queries_df = indexed_df.filter("rank = 1").drop("rank")

    def select_top_matches(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, ["name"], ["distance", "match"], num_matches)

    local_matches_df = checkpoint(
        select_top_matches(index.search(queries_df, indexed_df, num_matches))
    )
    bounds_df = queries_df.join(
        local_matches_df.filter(f"rank = {num_matches}"), "name", "left"
    )
    cells = index.cells_within(coalesce(col("distance") * radius_factor, lit(math.inf)))
    probes_df = bounds_df.select(
        "name", "vector", posexplode(cells).alias("visit", "cell")
    ).filter("visit > 0")
    matches_df = select_top_matches(
        local_matches_df.drop("rank").union(
            index.search(probes_df, indexed_df, num_matches)
        )
    )
    neighbours_df = matches_df.groupBy("name").agg(
        expr("sort_array(collect_list(struct(distance, match))) AS nearest")
    )
    lookup_df = queries_df.join(neighbours_df, "name").select("vector", "nearest")
    exclude_self_sql = f"slice(filter(nearest, other -> other.match != name), 1, {k})"
    joined_df = join_lookup(
        points_df, materialize(lookup_df), "vector", spread_by="name"
    )
    exploded_df = joined_df.selectExpr(
        "name", f"posexplode({exclude_self_sql}) AS (index, other)"
    )
    return exploded_df.selectExpr(
        "name", "index + 1 AS rank", "other.match", "other.distance"
    )
