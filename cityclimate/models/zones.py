"""Climate zone clustering and city similarity search based on annual temperature profiles."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from cityclimate.functions.comfort import mean_temperature
from cityclimate.operators import kmeans
from cityclimate.operators.ordering import add_row_number
from cityclimate.operators.similarity import similar_vectors
from cityclimate.storage.scratch import checkpoint

MONTHS = range(1, 13)


def annual_temperature_profiles(daily_df: DataFrame) -> DataFrame:
    """Return each city's twelve monthly mean temperatures as ``course``, dropping cities with missing months."""
    monthly_means_sql = ", ".join(
        f"avg(temp_mid) FILTER (WHERE month = {month})" for month in MONTHS
    )
    readings_df = daily_df.select(
        "city", F.month("date").alias("month"), mean_temperature().alias("temp_mid")
    )
    profiles_df = readings_df.groupBy("city").agg(
        expr(f"array_compact(array({monthly_means_sql})) AS course")
    )
    return profiles_df.filter(F.size("course") == len(MONTHS))


def climate_zones(profiles_df: DataFrame, num_zones: int = 5) -> DataFrame:
    """Assign each city a ``zone`` (1 is the coldest) and its ``distance`` from the zone's centroid.

    K-means is initialized with equal-sized buckets by mean temperature, and can only improve on them.
    """
    annual_mean = expr(
        f"aggregate(course, 0D, (total, mean) -> total + mean) / {len(MONTHS)}"
    )
    cities_df = add_row_number(
        profiles_df.withColumn("mean_temp", annual_mean), ["mean_temp", "city"], "index"
    )
    size, remainder = divmod(cities_df.count(), num_zones)
    if not size and not remainder:
        return cities_df.selectExpr("city", "mean_temp", "1 AS zone", "0D AS distance")
    bucket = expr(
        f"if(index < {remainder * (size + 1)}, index DIV {size + 1}, (index - {remainder}) DIV {size})"
    )
    cluster_id, centroids = kmeans.refine_clusters(
        cities_df, "course", len(MONTHS), bucket, num_zones
    )
    zone_ids = np.argsort(np.argsort(centroids.mean(axis=1), kind="stable")) + 1
    return cities_df.withColumn("group", cluster_id).select(
        "city",
        "mean_temp",
        get(lit(zone_ids.tolist()), "group").alias("zone"),
        get(kmeans.centroid_distances("course", centroids), "group").alias("distance"),
    )


def similar_cities(profiles_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's ``k`` nearest neighbours by Euclidean distance between temperature profiles."""
    matches_df = similar_vectors(
        checkpoint(profiles_df.selectExpr("city AS name", "course AS vector")), k
    )
    return matches_df.withColumnsRenamed({"name": "city", "match": "similar_city"})
