"""Cross-city models: month fixed effects on comfort, and PCA of provincial temperature anomalies."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, map_from_arrays, trunc

from cityclimate.cleaning.lookups import join_provinces
from cityclimate.functions.comfort import count_comfortable, mean_temperature
from cityclimate.functions.dates import year_month
from cityclimate.operators.linalg import column_labels, gram_matrix
from cityclimate.storage.scratch import checkpoint


def _reachability_matrix(overlap: np.ndarray) -> np.ndarray:
    """Return the transitive closure: 1 for each pair of months connected through shared cities, else 0."""
    reachable = np.sign(overlap)
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    return reachable


def monthly_comfort_shares(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Return the ``share`` of comfortable days for each ``city`` and ``month`` with at least ``min_days`` lows."""
    monthly_df = days.groupBy("city", trunc("date", "month").alias("month")).agg(
        count("temp_low").alias("lows"), count_comfortable().alias("comfortable")
    )
    return monthly_df.filter(col("lows") >= min_days).select(
        "city", year_month("month").alias("month"), expr("comfortable / lows AS share")
    )


def adjust_for_coverage(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Return each city's share of comfortable days, both raw and adjusted for missing months.

    Fits city and month fixed effects to the shares of months with at least ``min_days`` lows.
    Demeaning by city removes the city effects exactly. That leaves one equation per month, so the
    system can be solved directly regardless of the number of cities.
    """
    shares_df = monthly_comfort_shares(days, min_days)
    city_window = Window.partitionBy("city")
    city_months_df = checkpoint(
        shares_df.withColumns(
            {
                "excess": col("share") - avg("share").over(city_window),
                "weight": F.pow(count("*").over(city_window), -0.5),
            }
        )
    )
    months = column_labels(city_months_df, "month")
    overlap = gram_matrix(city_months_df, "city", "month", "weight", months)
    excess_by_month = dict(city_months_df.groupBy("month").sum("excess").collect())
    # Only differences between connected months are identifiable; the last term constrains their mean effect to 0.
    normal_matrix = (
        np.diag(overlap.sum(axis=1)) - overlap + _reachability_matrix(overlap)
    )
    month_effects = np.linalg.solve(
        normal_matrix, np.array([excess_by_month[month] for month in months])
    )
    effect_map = map_from_arrays(
        lit(months).cast("array<string>"),
        lit(month_effects.tolist()).cast("array<double>"),
    )
    return city_months_df.groupBy("city").agg(
        count("*").cast("int").alias("months"),
        avg("share").alias("raw_share"),
        avg(col("share") - effect_map[col("month")]).alias("adjusted_share"),
    )


def temperature_patterns(
    days: DataFrame, provinces_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the principal components of the provinces' daily temperature anomalies.

    An anomaly is the daily midpoint temperature minus the city's monthly mean, and is treated as 0 for a
    province with no rows on a date. Each component is signed so that its largest-magnitude loading is positive.
    """
    # The components are scale-invariant, so scale down to keep sums finite even for extreme readings.
    scaled_df = days.withColumns(
        {name: col(name) * 2.0**-64 for name in ("temp_high", "temp_low")}
    )
    readings_df = scaled_df.select(
        "city", "date", mean_temperature().alias("temp_mid")
    ).filter("temp_mid IS NOT NULL")
    monthly_mean = avg("temp_mid").over(
        Window.partitionBy("city", trunc("date", "month"))
    )
    anomalies_df = join_provinces(
        readings_df.withColumn("anomaly", col("temp_mid") - monthly_mean), provinces_df
    )
    series_df = checkpoint(
        anomalies_df.groupBy("date", "province").agg(avg("anomaly").alias("anomaly"))
    )
    series_df = series_df.withColumn(
        "anomaly",
        col("anomaly") / (series_df.agg(F.max(F.abs("anomaly"))).first()[0] or 1.0),
    )
    province_names = column_labels(series_df, "province")
    totals = dict(series_df.groupBy("province").sum("anomaly").collect())
    sums = np.array([totals[name] for name in province_names])
    num_dates = max(series_df.select("date").distinct().count(), 1)
    scatter = (
        gram_matrix(series_df, "date", "province", "anomaly", province_names)
        - np.outer(sums, sums) / num_dates
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    rows = []
    for component, index in enumerate(
        np.argsort(-eigenvalues)[:num_components], start=1
    ):
        loadings = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        variance_ratio = (
            float(eigenvalues[index] / eigenvalues.sum())
            if eigenvalues.sum() > 0
            else None
        )
        rows += [
            (component, name, loading, variance_ratio)
            for name, loading in zip(province_names, loadings.tolist())
        ]
    schema = "pattern int, province string, loading double, explained_share double"
    return days.sparkSession.createDataFrame(rows, schema)
