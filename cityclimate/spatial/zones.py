"""Connected components of the city graph: monthly comfort zones and pollution episodes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    struct,
)

from cityclimate.analytics.series import streak_id
from cityclimate.functions.comfort import is_comfortable_month
from cityclimate.operators.graph import connected_components
from cityclimate.operators.skew import SaltedJoiner, join_lookup
from cityclimate.storage.scratch import checkpoint, materialize


def _assign_node_ids(df: DataFrame) -> DataFrame:
    """Assign each row a ``node`` id. The ids are non-deterministic, so checkpoint them before use."""
    return checkpoint(df.withColumn("node", monotonically_increasing_id()))


def _build_edges(
    nodes_df: DataFrame, city_edges_df: DataFrame, time_col: str
) -> DataFrame:
    """Connect nodes of adjacent cities with equal ``time_col``. Salting spreads high-degree cities across all tasks."""
    src_df = join_lookup(
        nodes_df.selectExpr("city AS a", time_col, "node"), city_edges_df, "a", "inner"
    )
    dst_df = nodes_df.selectExpr("city AS b", time_col, "node AS other")
    joined_df = SaltedJoiner(city_edges_df, "b").join(
        src_df, dst_df.hint("merge"), ["b", time_col], "inner", spread_by="node"
    )
    return joined_df.selectExpr("node AS a", "other AS b")


def comfort_zones(
    monthly_df: DataFrame, positions_df: DataFrame, city_edges_df: DataFrame
) -> DataFrame:
    """Group each month's comfortable cities into connected regions, each named after the city that sorts first."""
    comfortable_df = monthly_df.filter(is_comfortable_month()).select(
        "year_month", "city"
    )
    nodes_df = _assign_node_ids(comfortable_df.join(positions_df, "city", "left_semi"))
    components_df = checkpoint(
        connected_components(
            nodes_df, _build_edges(nodes_df, city_edges_df, "year_month")
        )
    )
    regions_df = components_df.groupBy("component").agg(
        F.min("city").alias("region"), count("*").alias("region_cities")
    )
    labelled_df = join_lookup(
        components_df, materialize(regions_df), "component", spread_by="node"
    )
    return labelled_df.select("year_month", "city", "region", "region_cities")


def pollution_episodes(
    daily_df: DataFrame, city_edges_df: DataFrame, min_aqi: float = 150
) -> DataFrame:
    """Group city-days above ``min_aqi`` into episodes connected by consecutive dates and adjacent cities.

    ``daily_df`` has one row per city and date. A city's consecutive polluted days are first collapsed
    into a streak, so the graph has one node per streak rather than per day.
    """
    is_polluted = col("aqi") > min_aqi
    by_streak = (
        daily_df.filter(is_polluted)
        .withColumn("run", streak_id(is_polluted))
        .groupBy("city", "run")
    )
    streaks_df = _assign_node_ids(
        by_streak.agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("aqi").alias("aqi"),
        )
    )
    streak_days_df = streaks_df.withColumn(
        "day", expr("explode(sequence(unix_date(start_date), unix_date(end_date)))")
    )
    components_df = connected_components(
        streaks_df, _build_edges(streak_days_df, city_edges_df, "day")
    )
    episodes_df = components_df.groupBy("component").agg(
        F.min(struct("start_date", col("city").alias("first_city"))).alias("origin"),
        F.max("end_date").alias("end_date"),
        count_distinct("city").alias("cities"),
        expr("sum(datediff(end_date, start_date) + 1) AS city_days"),
        F.max("aqi").alias("peak_aqi"),
    )
    return episodes_df.select("origin.*", "end_date", "cities", "city_days", "peak_aqi")
