"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Within
a shard, vectors with the same direction share a node. The index is a table with one row of flat arrays per
shard, which can be written as Parquet and searched later. Queries are broadcast in blocks to avoid shuffling
the index. Candidates are rescored exactly, and the top-k results of all shards are merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    desc,
    lit,
    pmod,
    xxhash64,
)

from cityclimate.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from cityclimate.llm.hnsw import Graph
from cityclimate.llm.tasks import (
    set_default_arrow_batch_size,
    share,
    materialize_to_storage,
    compute_num_partitions,
)
from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import join_lookup

# Node ``n`` maps to the rows from ``node_starts[n]`` to ``node_starts[n + 1]`` of ``ids`` and ``vectors``.
INDEX_SCHEMA = (
    "dimension int, shard long, layer_sizes array<long>, layer_degrees array<long>, neighbours array<int>, "
    "node_starts array<long>, ids array<long>, vectors binary"
)

# Approximate size limit for a block of queries, since each block is broadcast.
BLOCK_BYTES = 32 << 20

_QUERY_BATCH_SIZE = 4_096


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id``, ``vector`` and ``dimension`` for rows with a non-null id and a finite, non-zero vector."""
    vectors_df = df.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_valid_vector = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return vectors_df.filter(f"id IS NOT NULL AND {is_valid_vector}").withColumn(
        "dimension", F.size("vector")
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _index_shard(degree: int, beam: int, shard: pa.Table) -> pa.Table:
    vectors = _to_scaled_matrix(shard)
    ids = shard["id"].to_numpy()
    _, direction_ids = np.unique(
        _normalize_vectors(vectors), axis=0, return_inverse=True
    )
    nodes = np.random.default_rng(0).permutation(direction_ids.max() + 1)[direction_ids]
    order = np.lexsort((ids, nodes))
    order = order[run_start_mask(nodes[order]) | run_start_mask(ids[order])]
    vectors = vectors[order]
    node_starts = lengths_to_offsets(np.bincount(nodes[order]))
    layers = Graph.build(
        _normalize_vectors(vectors[node_starts[:-1]]), degree, beam
    ).layers
    return pa.table(
        {
            "dimension": shard["dimension"][:1],
            "shard": shard["shard"][:1],
            "layer_sizes": [[len(layer) for layer in layers]],
            "layer_degrees": [[layer.shape[1] for layer in layers]],
            "neighbours": [np.concatenate(layers, axis=None)],
            "node_starts": [node_starts],
            "ids": [ids[order]],
            "vectors": [vectors.tobytes()],
        }
    )


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 16_000,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build an index with schema ``INDEX_SCHEMA`` and about ``shard_rows`` rows per shard.

    Each node links to ``degree`` of its ``beam`` nearest candidates, and up to twice as many in the
    base layer. Rows are dropped if their id is null, or their vector is null, empty, zero or
    contains a null or non-finite value. Rows are deduplicated, vectors of different dimensions are
    indexed separately, and other columns are ignored.
    """
    if degree < 2:
        raise ValueError("the degree must be at least 2")
    vectors_df = _select_valid_vectors(df, id_col, vector_col)
    shard_counts_df = materialize_to_storage(
        vectors_df.groupBy("dimension").agg(
            ceil(count("*") / shard_rows).alias("shards")
        )
    )
    joined_df = join_lookup(vectors_df, shard_counts_df, "dimension", spread_by="id")
    sharded_df = joined_df.withColumn("shard", pmod(xxhash64("id"), "shards"))
    # Use twice as many partitions as shards, so that two shards rarely hash to the same task.
    num_partitions = compute_num_partitions(
        df.sparkSession, 2 * (shard_counts_df.agg(F.sum("shards")).first()[0] or 0), 1
    )
    shards = sharded_df.repartition(num_partitions, "dimension", "shard").groupBy(
        "dimension", "shard"
    )
    return materialize_to_storage(
        shards.applyInArrow(
            lambda shard: _index_shard(degree, beam, shard), INDEX_SCHEMA
        )
    )


def _search_shard(
    k: int, beam: int, shard: pa.RecordBatch, queries: pa.Table
) -> pa.RecordBatch:
    array_cols = ("layer_sizes", "layer_degrees", "neighbours", "node_starts", "ids")
    sizes, degrees, neighbours, node_starts, ids = (
        shard[name][0].values.to_numpy() for name in array_cols
    )
    vectors = np.frombuffer(shard["vectors"][0].as_buffer(), np.float64).reshape(
        len(ids), -1
    )
    layers = [
        layer.reshape(size, -1)
        for layer, size in zip(np.split(neighbours, np.cumsum(sizes * degrees)), sizes)
    ]
    query_vectors = _to_scaled_matrix(queries)
    query_ids = queries["id"].to_numpy()

    # Over-fetch candidates to allow for self-matches and the graph's float32 precision.
    candidates = Graph(_normalize_vectors(vectors[node_starts[:-1]]), layers).search(
        _normalize_vectors(query_vectors), 2 * k + 2, beam
    )
    query_idx = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]
    rows_per_node = np.minimum(np.diff(node_starts)[nodes], k + 1)
    query_idx = np.repeat(query_idx, rows_per_node)
    row_idx = concat_ranges(node_starts[nodes], rows_per_node)
    scores = (query_vectors[query_idx] * vectors[row_idx]).sum(axis=1) / (
        _norms(query_vectors)[query_idx] * _norms(vectors)[row_idx]
    )

    order = np.lexsort((ids[row_idx], -scores, query_idx))
    order = order[ids[row_idx[order]] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _search_shards(
    k: int, beam: int, block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        queries = block.value.filter(pc.field("dimension") == shard["dimension"][0])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            yield _search_shard(k, beam, shard, queries.slice(start, _QUERY_BATCH_SIZE))


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 160,
    block_rows: int = 100_000,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Scores are exact double-precision cosine similarities, with ties broken by the smaller ``vec_id``. A query
    never matches its own id or vectors of another dimension. A wider ``beam`` increases both recall and cost.
    Queries are validated as in ``build_index``; results for queries that share an id are ranked together.

    The index is scanned once per block of about ``block_rows`` queries, and is never shuffled.
    """
    set_default_arrow_batch_size(spark := index_df.sparkSession)
    valid_queries_df = materialize_to_storage(
        _select_valid_vectors(queries_df, id_col, vector_col).distinct()
    )
    num_queries, total_bytes = valid_queries_df.selectExpr(
        "count(*)", "coalesce(8 * sum(dimension + 2), 0)"
    ).first()
    num_blocks = max(num_queries // block_rows, total_bytes // BLOCK_BYTES) + 1
    query_blocks_df = valid_queries_df.withColumn(
        "block", pmod(xxhash64("id", "vector"), lit(num_blocks))
    )
    if num_blocks > 1:
        query_blocks_df = materialize_to_storage(
            query_blocks_df.repartition("block"), "block"
        )
    block_results = []
    for block_id in range(num_blocks):
        block = share(spark, query_blocks_df.filter(col("block") == block_id).toArrow())
        candidates_df = index_df.mapInArrow(
            partial(_search_shards, k, beam, block),
            "query_id long, vec_id long, score double",
        )
        block_results.append(materialize_to_storage(_top_k_per_query(candidates_df, k)))
        block.unpersist()
    return (
        _top_k_per_query(union_by_name(block_results), k)
        if num_blocks > 1
        else block_results[0]
    )
