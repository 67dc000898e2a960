"""The nearest-neighbour graph of cities, used for outlier detection and province inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    first,
    greatest,
    least,
    map_from_entries,
    min_by,
    struct,
    trunc,
)

from cityclimate.cleaning.observations import with_city
from cityclimate.functions.geo import is_valid_coordinate
from cityclimate.operators.filters import filter_not_null
from cityclimate.operators.graph import nearest_sources
from cityclimate.operators.nearest import nearest_neighbours
from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import SaltedJoiner, join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

NUM_NEIGHBOURS = 3


def get_city_positions(coordinates_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the first valid position in the sheet for each normalised city, with its ``passthrough_cols``."""
    valid_df = with_city(
        coordinates_df.filter("city_raw != ''").filter(is_valid_coordinate())
    )
    return valid_df.groupBy("city").agg(
        *(
            min_by(name, "sheet_row").alias(name)
            for name in ("lon", "lat", *passthrough_cols)
        )
    )


def nearest_places(positions_df: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return the ``k`` nearest neighbours of each city from ``get_city_positions``. The relation may be asymmetric."""
    return nearest_neighbours(
        positions_df.withColumnRenamed("city", "name"), k
    ).withColumnRenamed("name", "city")


def build_neighbour_edges(neighbours_df: DataFrame) -> DataFrame:
    """Return one undirected edge (``a``, ``b``) per city pair where either is a nearest neighbour of the other.

    ``b`` is always a nearest neighbour of ``a``. A city therefore appears as ``a`` in only a few edges,
    even if it is the neighbour of thousands, so a join on ``a`` has no hot key.
    """
    by_pair = neighbours_df.groupBy(
        least("city", "neighbour"), greatest("city", "neighbour")
    )
    return by_pair.agg(expr("min(struct(city AS a, neighbour AS b)) AS link")).select(
        "link.*"
    )


def find_outlier_lows(
    daily_df: DataFrame, neighbours_df: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Find lows more than ``threshold`` degrees from the median of at least two neighbours on that date.

    ``daily_df`` has one row per city and date. Readings are packed into one row per city and month,
    so the joins shuffle about 30 times fewer rows. Many cities with identical coordinates may share
    one neighbour, so the join is salted to spread them across all tasks.
    """
    by_city_month = daily_df.filter("temp_low IS NOT NULL").groupBy(
        "city", trunc("date", "month").alias("month")
    )
    monthly_df = checkpoint(
        by_city_month.agg(
            map_from_entries(collect_list(struct("date", "temp_low"))).alias("lows")
        )
    )
    pairs_df = join_lookup(
        monthly_df.select("city", "month"), neighbours_df, "city", "inner"
    )
    neighbour_lows_df = monthly_df.withColumnRenamed("city", "neighbour").hint("merge")
    joined_df = SaltedJoiner(neighbours_df, "neighbour").join(
        pairs_df, neighbour_lows_df, ["neighbour", "month"], "inner", spread_by="city"
    )
    combined_df = union_by_name(
        [
            monthly_df.withColumnRenamed("lows", "own"),
            joined_df.select("city", "month", "lows"),
        ]
    )
    aggregated_df = combined_df.groupBy("city", "month").agg(
        first("own", ignorenulls=True).alias("own"),
        collect_list("lows").alias("around"),
    )
    exploded_df = aggregated_df.filter("size(around) >= 2").selectExpr(
        "city", "around", "explode(own) AS (date, temp_low)"
    )
    sorted_lows_expr = (
        "sort_array(array_compact(transform(around, lows -> lows[date])))"
    )
    comparable_df = filter_not_null(
        exploded_df.withColumn("around", expr(sorted_lows_expr)), "around"
    ).filter("size(around) >= 2")
    deviations_df = comparable_df.selectExpr(
        "city",
        "date",
        "temp_low",
        "size(around) AS neighbours",
        "(get(around, int((neighbours - 1) DIV 2)) + get(around, int(neighbours DIV 2))) / 2 AS neighbour_median",
        "temp_low - neighbour_median AS difference",
    )
    return deviations_df.filter(F.abs("difference") > threshold)


def suggest_provinces(
    cities_df: DataFrame, provinces_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """For each city without a province, suggest the nearest known province by hop count in the neighbour graph."""
    known_df = materialize(provinces_df.filter("province IS NOT NULL"))
    nearest_df = nearest_sources(
        build_neighbour_edges(neighbours_df), known_df.selectExpr("city AS node")
    )
    labelled_df = join_lookup(
        nearest_df,
        known_df.withColumnRenamed("city", "source"),
        "source",
        "inner",
        spread_by="node",
    )
    suggestions_df = labelled_df.selectExpr(
        "node AS city",
        "province AS suggested_province",
        "source AS source_city",
        "hops",
    )
    return cities_df.join(known_df, "city", "left_anti").join(
        suggestions_df, "city", "left"
    )
