"""Bounded-size summaries of all observations: sketches, frequent items and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    row_number,
    trunc,
    when,
    xxhash64,
)

from cityclimate.cleaning.lookups import join_provinces
from cityclimate.functions.comfort import is_comfortable
from cityclimate.functions.dates import count_distinct_days_in_month, year_month
from cityclimate.operators.filters import filter_not_null
from cityclimate.operators.ordering import top_k_per_group
from cityclimate.operators.reshape import combine_columns
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

# Log2 of the number of HyperLogLog registers, giving a standard error of 0.8%.
DISTINCT_PRECISION = 14


def estimate_temperature_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of highs and lows per province and month using sketches."""
    valid_rows = filter_not_null(daily, "date").filter("province IS NOT NULL")
    quantiles_sql = ", ".join(
        f"struct('{measure}' AS measure, count(temp_{measure}) AS n, "
        f"percentile_approx(temp_{measure}, array(0.05D, 0.5D, 0.95D), {QUANTILE_ACCURACY}) AS p)"
        for measure in ("high", "low")
    )
    by_month = valid_rows.groupBy("province", trunc("date", "month").alias("month"))
    quantiles = by_month.agg(expr(f"array({quantiles_sql}) AS measures")).select(
        "province", year_month("month").alias("year_month"), inline_outer("measures")
    )
    return quantiles.filter("n > 0").selectExpr(
        "* EXCEPT (p)", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95"
    )


def distinct_comfort_days(observations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count comfortable rows, cities and city-days per province and month, with totals labelled ``all``.

    ``observations`` must be parsed and have non-null dates. A city's distinct days in a month fit in
    one bitmask, so city-day counts are exact and additive. Distinct city counts are not additive
    across months, so they are estimated by merging HyperLogLog sketches.
    """
    with_comfort_date = observations.withColumn(
        "comfortable_date", when(is_comfortable(), col("date"))
    )
    city_months = with_comfort_date.groupBy(
        "city", trunc("date", "month").alias("month")
    ).agg(
        count("comfortable_date").alias("rows"),
        count_distinct_days_in_month("comfortable_date").alias("days"),
    )
    by_province = join_provinces(city_months.filter("rows > 0"), provinces).groupBy(
        "province", "month"
    )
    province_months = by_province.agg(
        F.sum("rows").alias("rows"),
        hll_sketch_agg("city", DISTINCT_PRECISION).alias("cities"),
        F.sum("days").alias("city_days"),
    )
    totals = province_months.cube("province", "month").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("cities")).alias("cities"),
        F.sum("city_days").alias("city_days"),
    )
    labelled = totals.select(
        "province",
        year_month("month").alias("year_month"),
        "row_count",
        "cities",
        "city_days",
    )
    return labelled.fillna("all", ["province", "year_month"])


def find_frequent_conditions(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the weather and wind text pairs that make up at least ``min_share`` of the rows with both.

    Map-side partial aggregation keeps the shuffle small enough to use exact counts.
    """
    valid_rows = raw.filter("weather != '' AND wind_raw != ''")
    pair_counts = checkpoint(
        valid_rows.groupBy("weather", "wind_raw").agg(
            count("*").alias("estimated_rows")
        )
    )
    total = pair_counts.agg(F.sum("estimated_rows")).first()[0] or 0
    frequent = pair_counts.filter(col("estimated_rows") / max(total, 1) >= min_share)
    return frequent.withColumn("total_rows", lit(total).cast("bigint"))


def sample_per_month(
    observations: DataFrame, provinces: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per province and month by taking the smallest ``row_id`` hashes.

    The sample is uniform and independent of row order and partitioning. ``observations`` must be
    parsed and have non-null dates. The pass that counts the groups also records each city's minimum
    hash. Once ``size`` cities have a minimum at or below a cutoff, no row above it can be sampled,
    so few rows need sorting.
    """
    group_keys = ["province", "month"]
    hashed = observations.select(
        "row_id",
        "city",
        trunc("date", "month").alias("month"),
        xxhash64(lit(seed), "row_id").alias("ticket"),
    )
    city_stats = hashed.groupBy("city", "month").agg(
        count("*").alias("rows"), F.min("ticket").alias("cutoff")
    )
    city_months = checkpoint(join_provinces(city_stats, provinces))
    group_sizes = city_months.groupBy(*group_keys).agg(
        F.sum("rows").alias("group_rows")
    )
    cutoffs = (
        top_k_per_group(city_months, group_keys, ["cutoff"], size)
        .filter(f"rank = {size}")
        .select(*group_keys, "cutoff")
    )
    group_stats = materialize(combine_columns([group_sizes, cutoffs], *group_keys))
    with_stats = join_lookup(
        join_provinces(hashed, provinces, "row_id"),
        group_stats,
        group_keys,
        spread_by="row_id",
    )
    candidates = with_stats.filter("cutoff IS NULL OR ticket <= cutoff")
    sample_number = row_number().over(Window.partitionBy(*group_keys).orderBy("row_id"))
    return top_k_per_group(candidates, group_keys, ["ticket"], size).select(
        "province",
        year_month("month").alias("year_month"),
        sample_number.alias("draw"),
        "row_id",
        "group_rows",
    )
