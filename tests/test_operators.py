"""Test the distributed operators against brute-force references on skewed and edge-case inputs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from cityclimate.operators import graph, kmeans, linalg, ordering, skew
from cityclimate.operators.nearest import nearest_neighbours
from cityclimate.operators.similarity import similar_vectors
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_rows_close,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def cluster_like(spark):
    with disable_broadcast_and_coalesce(spark):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS kind", "string(hash(id)) || id AS name"
    )
    sorted_rows = to_sorted_tuples(df)
    assert to_sorted_tuples(ordering.add_row_number(df, ["kind", "name"])) == [
        (n, *row) for n, row in enumerate(sorted_rows)
    ]
    group_offsets = {kind: n for n, (kind, _) in reversed(list(enumerate(sorted_rows)))}
    expected = [
        (kind, name, n - group_offsets[kind] + 1)
        for n, (kind, name) in enumerate(sorted_rows)
    ]
    assert (
        to_sorted_tuples(
            ordering.add_group_row_number(df, "kind", ["name"], "position")
        )
        == expected
    )
    assert ordering.add_row_number(df.filter("kind < 0"), ["name"]).isEmpty()


def test_row_numbers_are_stable_under_downstream_transformations(spark):
    numbered_df = ordering.add_row_number(spark.range(1000).toDF("value"), ["value"])
    for transformed_df in (
        numbered_df.filter("value % 7 = 3"),
        numbered_df.union(numbered_df),
        numbered_df.coalesce(2),
    ):
        assert all(
            row_number == value
            for row_number, value in to_sorted_tuples(transformed_df)
        )


def test_salted_join_balances_hot_key_and_matches_plain_join(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', nullif(string(id % 500), '1')) AS key"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("2", 3), (None, 4)], "key string, value int"
    )
    assert skew.find_hot_keys(df, "key") == ["hot"]
    for how in ("left", "inner"):
        joined_df = skew.join_lookup(df, lookup_df, "key", how, spread_by="id")
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            df.join(lookup_df, "key", how)
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_hot_keys_beyond_max_hot_keys_are_also_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(90_000).selectExpr("id", "id % 3 AS key", "'own' AS _salt")
    joined_df = skew.join_lookup(
        df, spark.range(3).toDF("key"), "key", "inner", spread_by="id"
    )
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key", "_salt")
    actual_df = grouped.agg(F.count("*"), count_distinct("task") > 4)
    assert to_sorted_tuples(actual_df) == [
        (key, "own", 30_000, True) for key in range(3)
    ]


def test_running_totals_continue_across_partitions(spark):
    totals_df = ordering.add_running_total(
        spark.range(500).repartition(5), ["id"], "id", "before"
    )
    assert to_sorted_tuples(totals_df) == [(n, n * (n - 1) // 2) for n in range(500)]


def reference_bfs(sources, edges) -> dict:
    """Map each reachable node to its (source, hops) using a pure-Python breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    visited = {source: (source, 0) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in adjacency[node] - visited.keys():
            visited[neighbour] = (visited[node][0], visited[node][1] + 1)
            queue.append(neighbour)
    return visited


@pytest.mark.parametrize("few_edges", [0, graph.FEW_EDGES])
def test_connected_components_match_bfs_on_chain_star_and_random_edges(
    spark, monkeypatch, few_edges
):
    monkeypatch.setattr(graph, "FEW_EDGES", few_edges)
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    components_df = graph.connected_components(
        spark.range(4000).toDF("node"), make_df(spark, edges, "a bigint, b bigint")
    )
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(components_df):
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == 4000
    assert all(
        nodes == sorted(reference_bfs([component], edges))
        for component, nodes in nodes_by_component.items()
    )


def test_isolated_nodes_form_singleton_components(spark):
    components_df = graph.connected_components(
        spark.range(2).toDF("node"), make_df(spark, [], "a bigint, b bigint")
    )
    assert to_sorted_tuples(components_df) == [(0, 0), (1, 1)]


def test_nearest_sources_breaks_ties_by_smallest_source(spark):
    lattice = [
        (n, n + step)
        for n in range(49)
        for step in (1, 7)
        if n + step < 49 and (step == 7 or n % 7 < 6)
    ]
    edges = [*lattice, (9, 17), (100, 101)]
    sources = [0, 6, 77]
    actual_df = graph.nearest_sources(
        make_df(spark, edges, "a bigint, b bigint"),
        make_df(spark, zip(sources), "node bigint"),
    )
    assert to_sorted_tuples(actual_df) == sorted(
        (node, *nearest)
        for node, nearest in reference_bfs(sources, edges).items()
        if nearest[1]
    )


def brute_force_knn(points, k) -> list[tuple]:
    names, lon, lat = zip(*points)
    lon, lat = np.radians(lon), np.radians(lat)
    rows = []
    for i, name in enumerate(names):
        sin_half_dlat = np.sin((lat - lat[i]) / 2)
        sin_half_dlon = np.sin((lon - lon[i]) / 2)
        haversine = sin_half_dlat**2 + np.cos(lat) * np.cos(lat[i]) * sin_half_dlon**2
        distances = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        ranked = sorted(
            (round(km * 1000), neighbour, km)
            for neighbour, km in zip(names, distances.tolist())
            if neighbour != name
        )
        rows += [
            (name, rank, neighbour, km)
            for rank, (_, neighbour, km) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("size", [1, 3, 900])
def test_nearest_neighbours_handles_duplicates_clusters_poles_and_antimeridian(
    spark, size
):
    rng = random.Random(size)
    samplers = [
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
        lambda: (0.0, 0.0),
        lambda: (rng.gauss(116, 1e-4), rng.gauss(40, 1e-4)),
        lambda: (0.0, 0.0),
        lambda: (
            rng.choice([-180, 179.99, -179.98]),
            rng.choice([90.0, rng.uniform(80, 90)]),
        ),
        lambda: (float(rng.randrange(100, 112)), float(rng.randrange(20, 32))),
    ]
    points = [(f"p{n}", *samplers[n % len(samplers)]()) for n in range(size)]
    actual_df = nearest_neighbours(
        make_df(spark, points, "name string, lon double, lat double"), 3
    )
    assert_rows_close(
        to_sorted_tuples(actual_df), brute_force_knn(points, 3), tolerance=1e-9
    )


@pytest.mark.parametrize(
    ("size", "reach", "recall"),
    [(1, 0.7, 1), (4, 0.7, 1), (900, 1.0, 1), (3000, 0.7, 0.98)],
)
def test_similar_vectors_meets_recall_on_random_and_duplicate_vectors(
    spark, size, reach, recall
):
    vectors = np.random.default_rng(size).normal(size=(size, 12))
    vectors[::3] = vectors[0]
    points_df = make_df(
        spark,
        zip(map(str, range(size)), vectors.tolist()),
        "name string, vector array<double>",
    )
    matches = to_sorted_tuples(similar_vectors(points_df, 5, reach, block_size=20))
    k = min(5, size - 1)
    assert (
        len({(name, match) for name, _, match, _ in matches if name != match})
        == len(matches)
        == size * k
    )
    hits = 0
    for name, _, match, distance in matches:
        distances = np.linalg.norm(vectors - vectors[int(name)], axis=1)
        assert distance == pytest.approx(distances[int(match)])
        hits += distance <= np.partition(distances, k)[k] + 1e-9
    assert hits >= recall * len(matches)


@pytest.mark.parametrize(
    ("values", "groups"),
    [([1.1] * 50 + [2.0, 3.0, 4.0, 9.0], 5), ([1.1] * 50 + [2.0] * 7, 2)],
)
def test_kmeans_returns_one_cluster_per_distinct_point(spark, values, groups):
    points_df = make_df(
        spark,
        ((n, [value]) for n, value in enumerate(values)),
        "n int, vector array<double>",
    )
    cluster_col, centroids = kmeans.refine_clusters(
        points_df, "vector", 1, expr("n DIV 12"), 5
    )
    assert len(centroids) == groups
    assert all(
        centroids[index] == pytest.approx(vector)
        for vector, index in points_df.select("vector", cluster_col).collect()
    )


def test_gram_matrix_of_sparse_rows(spark):
    dense = np.random.default_rng(5).normal(size=(300, 4)).clip(0)
    entries = [
        (row, "abcd"[column], value)
        for (row, column), value in np.ndenumerate(dense)
        if value
    ]
    sparse_df = make_df(spark, entries, "row int, label string, value double")
    assert linalg.column_labels(sparse_df, "label") == list("abcd")
    assert linalg.gram_matrix(
        sparse_df, "row", "label", "value", list("abcd")
    ) == pytest.approx(dense.T @ dense)
