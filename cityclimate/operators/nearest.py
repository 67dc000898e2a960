"""Exact geospatial k-nearest-neighbour search without a cross join.

1. Points with identical coordinates form one *site*. Only a site's first few points by name can be
   returned as neighbours, so many co-located points cost no more to search than a few.
2. Points are sorted along a space-filling curve. A window over adjacent points gives each site a
   search radius that is guaranteed to contain its nearest neighbours.
3. Each site probes a grid whose cell size matches that radius: at most eight cells with a few
   points each, regardless of local density.

The grid uses 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from cityclimate.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from cityclimate.operators.ordering import top_k_per_group
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

_SITE_COLUMNS = ["lon", "lat"]
_AXES = ("x", "y", "z")

# Search radius padding in km, needed because distances that round to the same metre are ties.
_TIE_MARGIN = 0.002

# Side length in km of the earth's bounding cube, which the grids subdivide.
_CUBE_SIZE = 2**14


def _cell_index(coordinate: str, cell_size: str) -> str:
    return f"floor(({coordinate} + {_CUBE_SIZE // 2}) / {cell_size})"


def _morton_code() -> Column:
    """Return a point's Morton (Z-order) code. Parsing binary digits as octal spaces them three bits apart."""
    axis_bits = (
        f"bigint(conv(bin({_cell_index(axis, f'{_CUBE_SIZE / 2**20}D')}), 8, 10))"
        for axis in _AXES
    )
    return expr(
        " + ".join(f"{bits} * {2**shift}" for shift, bits in enumerate(axis_bits))
    )


def _with_search_radius(candidates_df: DataFrame, k: int) -> DataFrame:
    """Add a Euclidean ``radius`` containing ``k`` other candidates, and the matching grid cell size, ``side``."""
    encoded_df = candidates_df.withColumns(cartesian_km()).withColumn(
        "curve", _morton_code()
    )
    partitioned_df = encoded_df.repartitionByRange("curve").withColumn(
        "stretch", spark_partition_id()
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "name")
        .rowsBetween(-3 * k, 3 * k)
    )
    nearby_df = checkpoint(partitioned_df).withColumn(
        "nearby", collect_list(struct(*_AXES)).over(window)
    )
    distances_sql = "sort_array(transform(nearby, p -> sqrt(pow(p.x - x, 2) + pow(p.y - y, 2) + pow(p.z - z, 2))))"
    return nearby_df.selectExpr(
        "* EXCEPT (curve, stretch, nearby)",
        f"coalesce(get({distances_sql}, {k}), {2 * EARTH_RADIUS_KM}D) + {_TIE_MARGIN}D AS radius",
        "pow(2, ceil(log2(2 * radius))) AS side",
    )


def _nearest_to_sites(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates for each site, including points at the site itself."""
    probes_df = candidates_df.filter("rank = 1").drop("name", "rank")
    # Cell sizes are powers of two between a few metres and the size of the earth, so there are fewer than 30.
    cell_sizes = [row.side for row in probes_df.select("side").distinct().collect()]
    for axis in _AXES:
        cell_range_sql = f"sequence({_cell_index(f'{axis} - radius', 'side')}, {_cell_index(f'{axis} + radius', 'side')})"
        probes_df = probes_df.withColumn(f"cell_{axis}", explode(expr(cell_range_sql)))
    indexed_df = candidates_df.withColumn(
        "side", explode(lit(cell_sizes).cast("array<double>"))
    ).selectExpr(
        "name AS neighbour",
        "struct(lon, lat, x, y, z) AS there",
        "side",
        *(f"{_cell_index(axis, 'side')} AS cell_{axis}" for axis in _AXES),
    )
    # Force a sort-merge join: the optimizer's size estimate ignores exploded rows, so it might broadcast them.
    pairs_df = probes_df.join(
        indexed_df.hint("merge"), ["side", *(f"cell_{axis}" for axis in _AXES)]
    )
    in_radius_df = pairs_df.filter(
        " + ".join(f"pow(there.{axis} - {axis}, 2)" for axis in _AXES)
        + " <= pow(radius, 2)"
    )
    distance = great_circle_km(*_SITE_COLUMNS, "there.lon", "there.lat").alias(
        "distance_km"
    )
    distances_df = in_radius_df.select(
        *_SITE_COLUMNS, "neighbour", distance
    ).withColumn("metres", expr("rint(distance_km * 1000)"))
    return top_k_per_group(distances_df, _SITE_COLUMNS, ["metres", "neighbour"], k)


def nearest_neighbours(points_df: DataFrame, k: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, excluding itself, with no distance limit.

    ``points_df`` has a unique ``name`` with ``lon`` and ``lat``. The result has ``name``, ``rank``,
    ``neighbour`` and ``distance_km``, ranked by distance rounded to metres and then by name.
    """
    candidates_df = checkpoint(
        _with_search_radius(
            top_k_per_group(points_df, _SITE_COLUMNS, ["name"], k + 1), k
        )
    )
    sorted_neighbours = sort_array(
        collect_list(struct("rank", "neighbour", "distance_km"))
    )
    lookup_df = (
        _nearest_to_sites(candidates_df, k + 1)
        .groupBy(*_SITE_COLUMNS)
        .agg(sorted_neighbours.alias("nearest"))
    )
    exclude_self_sql = (
        f"slice(filter(nearest, other -> other.neighbour != name), 1, {k})"
    )
    joined_df = join_lookup(
        points_df, materialize(lookup_df), _SITE_COLUMNS, spread_by="name"
    )
    exploded_df = joined_df.selectExpr(
        "name", f"posexplode({exclude_self_sql}) AS (index, other)"
    )
    return exploded_df.selectExpr(
        "name", "index + 1 AS rank", "other.neighbour", "other.distance_km"
    )
