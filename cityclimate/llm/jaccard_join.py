"""Exact Jaccard similarity self-join of documents over their word shingles.

1. Identical texts are deduplicated, starting with a map-side combine, so copies add no further cost.
2. PartEnum signatures are computed for each distinct text. Any two similar texts share at least one.
3. The smallest member of a signature is its pivot. Signatures with the same pivot are merged into one
   candidate group, so that texts which share many signatures are not compared repeatedly.
4. Each group is compared in blocks of bounded size. A few members (the panel) are replicated to every
   block. Members connected to the most frequent root are already in one component and are not compared
   with each other again, so a huge group of near-duplicates takes linear work.
5. While many members remain outside their group's largest component, the edges of all groups are merged
   and those members are compared with a growing sample of that component's blocks. Only the members
   still unresolved after that are compared with the whole group.

Tasks emit one root per member rather than pairs, and the roots are merged into connected components. Only
``find_similar_pairs`` returns the pairs themselves, so it compares every pair of blocks within a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from cityclimate.llm.arrays import distinct
from cityclimate.llm.partenum import (
    PartEnum,
    build_common_shingle_table,
    shingle_sets,
    pairwise_jaccard,
)
from cityclimate.llm.repeats import ENTRIES_PER_SHARD, DuplicateKeyFinder
from cityclimate.llm.tasks import (
    with_arrow_columns,
    share,
    flatten_struct,
    materialize_to_storage,
    compute_num_partitions,
    text_or_empty,
    slice_text_batches,
)
from cityclimate.llm.words import WORD_PATTERN
from cityclimate.operators.graph import connected_components
from cityclimate.operators.reshape import unique_column_name
from cityclimate.operators.skew import SaltedJoiner, join_lookup

# A shingle is recorded when it occurs in this many texts of one batch slice. The most often recorded count as common.
_COMMON_SHINGLE_DOC_FREQ = 3
MAX_COMMON_SHINGLES = 100_000

# Approximate limit on shingles per block, so blocks of long texts have fewer members.
_SHINGLES_PER_BLOCK = 400_000

# Approximate ratio of block size to panel size.
_BLOCK_PER_PANEL = 32

# Groups with at most this many blocks outside the largest component skip sampling and are compared exhaustively.
_SMALL_GROUP_BLOCKS = 2

_TILE_ID_SQL = "shiftleft(least(own, other), 32) + greatest(own, other)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: two texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are sequences of ``shingle_words`` consecutive words, compared by a 64-bit hash.
    ``block_members`` limits how much a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_members: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or self.block_members < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles and blocks need a positive size, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _digest(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _deduplicate_texts(
    docs: DataFrame,
    config: SimilarityConfig,
    id_col: str,
    text_col: str,
    carried: Column,
) -> DataFrame:
    """Return one ``member`` per distinct text with words, keeping its smallest ``id`` and that row's ``carried`` value."""

    def compute_shingle_stats(texts: pa.Array) -> tuple[list, list]:
        sets = shingle_sets(texts, config.shingle_words)
        sorted_shingles = np.sort(np.concatenate(sets))
        lag = _COMMON_SHINGLE_DOC_FREQ - 1
        frequent = distinct(
            sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
        ).view(np.int64)
        return list(map(len, sets)), [frequent, *[None] * (len(sets) - 1)]

    row = struct(
        col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        carried.alias("carried"),
    )
    rows = docs.filter(text_or_empty(text_col).rlike(WORD_PATTERN)).select(
        _digest(text_col).alias("digest"), row.alias("row")
    )
    deduplicated = rows.groupBy("digest").agg(
        expr("min_by(row, struct(row.id IS NULL, row.id)) AS row")
    )
    members = deduplicated.select(
        "digest", "row.*", monotonically_increasing_id().alias("member")
    )
    return materialize_to_storage(
        with_arrow_columns(
            members,
            [col("text")],
            compute_shingle_stats,
            "n_shingles long, noted array<long>",
        )
    )


def _build_candidate_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``pivot``, ``member``) rows such that any two similar texts share a pivot."""
    spark, ratio = texts.sparkSession, config.ratio
    shingle_counts = (
        texts.select(explode("noted").alias("shingle")).groupBy("shingle").count()
    )
    common_shingles = (
        shingle_counts.orderBy(desc("count"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()["shingle"]
        .to_numpy()
    )
    scheme = share(spark, PartEnum(ratio, build_common_shingle_table(common_shingles)))
    # A set has about three signatures for each element by which it may differ from a matching set.
    estimated_signatures = (
        texts.agg(
            F.sum(col("n_shingles") * float(3 * (1 - ratio) / ratio) + 1)
        ).first()[0]
        or 0
    )
    finder = DuplicateKeyFinder(
        "uint64",
        ("member",),
        compute_num_partitions(spark, int(estimated_signatures), ENTRIES_PER_SHARD),
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_by_slice = (
                shingle_sets(batch_slice["text"], config.shingle_words)
                for batch_slice in slice_text_batches([batch])
            )
            if keys := [
                scheme.value.signatures(shingles)
                for sets in sets_by_slice
                for shingles in sets
            ]:
                yield finder.pack(
                    np.concatenate(keys),
                    np.repeat(batch["member"].to_numpy(), list(map(len, keys))),
                )

    shared_signatures = materialize_to_storage(
        finder.repeated(
            texts.select("text", "member").mapInArrow(
                compute_signatures, finder.pack_schema
            )
        )
    )
    pivots = materialize_to_storage(
        shared_signatures.groupBy("key").agg(F.min("member").alias("pivot"))
    )
    return materialize_to_storage(
        join_lookup(shared_signatures, pivots, "key", "inner", spread_by="member")
        .select("pivot", "member")
        .distinct()
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for the members that belong to a candidate group."""

    def serialize_shingles(texts: pa.Array) -> list[list]:
        return [
            [
                shingles.tobytes()
                for shingles in shingle_sets(texts, config.shingle_words)
            ]
        ]

    candidates = texts.join(
        groups.select("member").distinct().hint("shuffle_hash"), "member", "left_semi"
    )
    sets = with_arrow_columns(
        candidates, [col("text")], serialize_shingles, "shingles binary"
    )
    return materialize_to_storage(sets.select("member", "id", "n_shingles", "shingles"))


def _count_blocks(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the block ``capacity`` and the number of ``blocks`` for each ``pivot`` group."""
    capacity = expr(
        f"greatest(1, least({config.block_members}, {_SHINGLES_PER_BLOCK} div n_shingles))"
    )
    capacities = sets.select(col("member").alias("pivot"), capacity.alias("capacity"))
    group_sizes = groups.groupBy("pivot").count().join(capacities, "pivot")
    return materialize_to_storage(
        group_sizes.selectExpr("pivot", "capacity", "ceil(count / capacity) AS blocks")
    )


def _group_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    """Join shingle sets and group by ``pivot`` and ``tile``. The join is salted, as a member can be in very many tiles."""
    joined = SaltedJoiner(tiles, "member").join(
        tiles, sets.hint("merge"), ["member"], "inner", spread_by="tile"
    )
    return joined.groupBy("pivot", "tile")


def _roots(tiles: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Find each member's ``root``: the smallest member of its component within a tile, preferring panel members."""

    def find_tile_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("on_panel", "descending"), ("member", "ascending")])
        adjacency = pairwise_jaccard(tile["shingles"], ratio) > 0
        roots = np.arange(len(adjacency))
        while not np.array_equal(
            next_roots := roots[np.where(adjacency, roots, len(roots)).min(axis=1)],
            roots,
        ):
            roots = next_roots
        return tile.select(["pivot", "member"]).append_column(
            "root", tile["member"].take(roots)
        )

    grouped_tiles = _group_by_tile(
        tiles.select("pivot", "tile", "member", "on_panel"),
        sets.select("member", "shingles"),
    )
    return materialize_to_storage(
        grouped_tiles.applyInArrow(
            find_tile_roots, "pivot long, member long, root long"
        )
    )


def _find_unresolved_groups(
    assignments: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Return the groups that have multiple blocks and multiple roots.

    ``hub`` is the most frequent root. ``near`` and ``far`` count the blocks inside and outside its component.
    """
    component_sizes = assignments.groupBy("pivot", "root").count().groupBy("pivot")
    group_stats = component_sizes.agg(
        F.max(struct("count", "root")).alias("largest"), F.sum("count").alias("total")
    )
    unresolved = group_stats.filter("largest.count < total").join(
        block_counts.filter("blocks > 1"), "pivot"
    )
    far_sql = "ceil((total - largest.count) / capacity) AS far"
    near_sql = "ceil(largest.count / capacity) AS near"
    return materialize_to_storage(
        unresolved.selectExpr("pivot", "largest.root AS hub", far_sql, near_sql)
    )


def _sample_tiles(members: DataFrame, num_samples: int) -> DataFrame:
    """Build tiles pairing each far block with up to ``num_samples`` near blocks, rehashing members for each sample size."""
    replicated = members.selectExpr(
        "*",
        "root = hub AS on_panel",
        f"pmod(xxhash64(pivot, member, {num_samples}), if(root = hub, near, far)) AS own",
        f"explode(sequence(0, least({num_samples}, near) - 1)) AS turn",
    )
    # For each value of turn, far block b is paired with near block (b + turn) % near.
    first_block_sql = "pmod(own - turn, near)"
    far_blocks_sql = f"CASE WHEN NOT on_panel THEN array(own) WHEN {first_block_sql} < far THEN sequence({first_block_sql}, far - 1, near) END"
    return replicated.withColumn("block", explode(expr(far_blocks_sql))).withColumn(
        "tile", expr("shiftleft(block, 32) + turn")
    )


def _enumerate_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for every pair of blocks that includes a far block. Far blocks are numbered first."""
    block_pairs = members.selectExpr(
        "pivot",
        "member",
        "false AS on_panel",
        "if(root = hub, far + pmod(xxhash64(member), near), pmod(xxhash64(member), far)) AS own",
        "explode(sequence(0, if(root = hub, far, far + near) - 1)) AS other",
    )
    return block_pairs.withColumn("tile", expr(_TILE_ID_SQL))


def _find_spanning_edges(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    block_counts = _count_blocks(groups, sets, config)
    hash_sql = "xxhash64(pivot, member)"
    on_panel = expr(
        f"member = pivot OR pmod({hash_sql}, {_BLOCK_PER_PANEL} * blocks) = 0"
    )
    assigned_blocks = expr(
        f"explode(if(on_panel, sequence(0, blocks - 1), array(pmod({hash_sql}, blocks))))"
    )
    sized_groups = join_lookup(
        groups, block_counts, "pivot", "inner", spread_by="member"
    )
    roots = _roots(
        sized_groups.withColumn("on_panel", on_panel).withColumn(
            "tile", assigned_blocks
        ),
        sets,
        config.ratio,
    )

    def get_edges() -> DataFrame:
        return roots.filter("member != root").selectExpr("member AS a", "root AS b")

    def get_members(selected_groups: DataFrame) -> DataFrame:
        return join_lookup(
            assignments, selected_groups, "pivot", "inner", spread_by="member"
        ).distinct()

    # Stop sampling before its cumulative cost exceeds that of comparing against the whole group.
    assignments, num_samples, unresolved = (
        roots,
        0,
        _find_unresolved_groups(roots, block_counts),
    )
    while not (
        large_groups := unresolved.filter(
            f"far > {_SMALL_GROUP_BLOCKS} AND far + near >= {4 * num_samples}"
        )
    ).isEmpty():
        if num_samples:
            roots = roots.union(
                _roots(
                    _sample_tiles(get_members(large_groups), num_samples),
                    sets,
                    config.ratio,
                )
            )
        pending_nodes = (
            get_members(unresolved).selectExpr("pivot", "member AS node").distinct()
        )
        components = connected_components(pending_nodes, get_edges())
        assignments = materialize_to_storage(
            components.selectExpr("pivot", "node AS member", "component AS root")
        )
        num_samples = max(2 * num_samples, 1)
        unresolved = _find_unresolved_groups(assignments, block_counts)
    if not unresolved.isEmpty():
        roots = roots.union(
            _roots(_enumerate_tiles(get_members(unresolved)), sets, config.ratio)
        )
    return get_edges()


def _find_component_representatives(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each candidate ``member`` to its component's representative, as ``leader`` and ``leader_id``."""
    groups = _build_candidate_groups(texts, config)
    sets = _build_candidate_shingle_sets(texts, groups, config)
    nodes = (
        texts.select("member", "id")
        .join(sets.select("member"), "member")
        .withColumnRenamed("member", "node")
    )
    components = materialize_to_storage(
        connected_components(nodes, _find_spanning_edges(groups, sets, config))
    )
    representatives = materialize_to_storage(
        components.groupBy("component").agg(
            expr("min(struct(id IS NULL AS unnamed, id, node)) AS first")
        )
    )
    joined = join_lookup(
        components, representatives, "component", "inner", spread_by="node"
    )
    return joined.selectExpr(
        "node AS member", "first.node AS leader", "first.id AS leader_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a mapping from documents to their representatives.

    A text is represented by its smallest id. The first DataFrame lists each pair once, with ``left_id``
    less than ``right_id``, and its ``jaccard`` similarity. The second maps each ``doc_id`` to its
    ``representative``. Rows with a null id or no words are excluded from both; other columns are ignored.
    """
    docs_with_id = docs.filter(isnotnull(id_col))
    ratio = config.ratio
    texts = _deduplicate_texts(
        docs_with_id, config, id_col, text_col, carried=lit(True)
    )
    groups = _build_candidate_groups(texts, config)
    sets = _build_candidate_shingle_sets(texts, groups, config)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        similarities = np.triu(pairwise_jaccard(tile["shingles"], ratio), 1)
        left, right = np.nonzero(similarities)
        ids = {"left_id": tile["id"].take(left), "right_id": tile["id"].take(right)}
        return pa.table(ids | {"jaccard": similarities[left, right]})

    sized_groups = join_lookup(
        groups,
        _count_blocks(groups, sets, config),
        "pivot",
        "inner",
        spread_by="member",
    )
    block_pairs = sized_groups.selectExpr(
        "pivot",
        "member",
        "pmod(xxhash64(member), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    tiles = _group_by_tile(block_pairs.withColumn("tile", expr(_TILE_ID_SQL)), sets)
    pairs = tiles.applyInArrow(
        find_tile_pairs, f"left_id {id_type}, right_id {id_type}, jaccard double"
    ).distinct()
    digests = docs_with_id.select(
        col(id_col).alias("doc_id"), _digest(text_col).alias("digest")
    )
    members = join_lookup(
        digests, texts.select("digest", "id"), "digest", "inner", spread_by="doc_id"
    )
    return pairs, members.selectExpr("doc_id", "id AS representative")


def assign_similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component, including its own.

    A text that is null or has no words has no shingles and matches nothing. Each row is matched on its
    own text, even if ids are duplicated. Rows with a null id are matched normally; ``component_id`` is
    null only if every id in the component is null. Existing columns with these names are overwritten.
    """
    texts = _deduplicate_texts(docs, config, id_col, text_col, carried=lit(True))
    join_key = unique_column_name(docs, "digest")
    label_col = unique_column_name(docs, "label")
    label_struct = struct(
        "n_shingles", coalesce("leader_id", "id").alias("component_id")
    )
    labels = (
        texts.join(_find_component_representatives(texts, config), "member", "left")
        .select("digest", label_struct)
        .toDF(join_key, label_col)
    )
    joined = join_lookup(
        docs.withColumn(join_key, _digest(text_col)),
        materialize_to_storage(labels),
        join_key,
        spread_by=id_col,
    ).drop(join_key)
    default_label = struct(
        lit(0).cast("long").alias("n_shingles"), col(id_col).alias("component_id")
    )
    return flatten_struct(
        joined.withColumn(label_col, coalesce(label_col, default_label)), label_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component, unchanged.

    Exact duplicates are reduced to one row. Rows whose text is null or has no words match nothing and are all kept.
    """
    row_col = unique_column_name(docs, "row")
    packed = docs.select(
        id_col, text_col, struct("*").withField(text_col, lit(True)).alias(row_col)
    )
    texts = _deduplicate_texts(packed, config, id_col, text_col, carried=col(row_col))
    duplicates = materialize_to_storage(
        _find_component_representatives(texts, config)
        .filter("member != leader")
        .select("member")
    )
    representatives = join_lookup(texts, duplicates, "member", "left_anti")
    restored = representatives.select(
        col("carried").withField(text_col, col("text")).alias("row")
    ).select("row.*")
    return restored.union(docs.filter(~text_or_empty(text_col).rlike(WORD_PATTERN)))
