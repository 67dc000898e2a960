"""The daily table: every observation, parsed and enriched with coordinates and province."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import parse, with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.skew import join_lookup
from cityclimate.schemas import DAILY
from cityclimate.storage.buckets import BucketedObservations
from cityclimate.storage.layout import PARTITION_COLUMN

# Metrics collected while writing the daily table: total rows, and rows missing values needed downstream.
COUNTERS = {
    "row_count": "true",
    "without_coordinates": "lon IS NULL",
    "without_province": "province IS NULL",
    "without_date": "date IS NULL",
    "without_low": "temp_low IS NULL",
}


def build_daily_rows(
    raw: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily table rows, plus the ``sheet_row`` that supplied the coordinates.

    No rows are dropped or deduplicated. If a folder has two coordinate rows, its observations appear twice.

    Small lookups are broadcast, so the observations are not shuffled. Large lookups are first
    joined per folder, so the observations are shuffled once, with skewed folders spread across tasks.
    A shuffle hash join with the folders as the build side avoids sorting the observations.
    """
    observations = parse(raw, settings)
    if lookups.are_small():
        enriched = lookups.locate(observations)
    else:
        folder_lookup = lookups.locate(
            with_city(raw.select("city_raw").distinct())
        ).drop("city")
        enriched = join_lookup(
            observations,
            folder_lookup.hint("shuffle_hash"),
            "city_raw",
            spread_by="row_id",
        )
    return enriched.withColumnRenamed("row_id", "id").select(*DAILY.names, "sheet_row")


def build_bucketed_daily_rows(
    observations: BucketedObservations, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the same rows as ``build_daily_rows``, plus ``piece`` and ``PARTITION_COLUMN``.

    The observations stay in their buckets and are not shuffled. Lookups that are too large to
    broadcast are joined per folder and distributed to the matching buckets.
    """
    parsed = parse(observations.rows.withColumnRenamed("city", "bucket_city"), settings)
    if lookups.are_small():
        enriched = lookups.locate(parsed)
    else:
        folder_lookup = observations.layout.deal(
            lookups.locate(observations.folders)
        ).hint("merge")
        folder_lookup = folder_lookup.withColumnsRenamed(
            {name: f"place_{name}" for name in observations.folders.columns}
        )
        # An equality predicate would make the folder a third join key, which is not a bucketing column.
        same_folder = col("city_raw").between(
            col("place_city_raw"), col("place_city_raw")
        )
        enriched = parsed.join(
            folder_lookup,
            F.expr("bucket_city = place_city AND piece = place_piece") & same_folder,
            "left",
        )
    # The two city columns are equal, but Spark only tracks the sort order of bucket_city through the join.
    renamed = enriched.drop("city").withColumnsRenamed(
        {"row_id": "id", "bucket_city": "city"}
    )
    return renamed.select(*DAILY.names, "sheet_row", "piece", PARTITION_COLUMN)


def partial_aggregate_by_city(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    coordinates: DataFrame | None = None,
) -> DataFrame:
    """Return the partial aggregates of ``aggregate_by_city``, for callers that do the final merge themselves."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if coordinates is None:
        return df.groupBy("city", *keys).agg(*agg_exprs)
    folder_totals = df.groupBy("city_raw", *keys).agg(*agg_exprs)
    return with_city(
        join_lookup(folder_totals, coordinates.select("city_raw"), "city_raw")
    )


def aggregate_by_city(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    coordinates: DataFrame | None = None,
) -> DataFrame:
    """Compute sums or counts over the daily table, grouped by city and ``keys``.

    ``df`` holds daily rows or, if ``coordinates`` is given, parsed but unenriched observations.
    These are pre-aggregated per folder, and the totals are repeated for each of the folder's
    coordinate rows. This gives the same result without joining individual observations.
    """
    partials = partial_aggregate_by_city(df, keys, aggregations, coordinates)
    if coordinates is None:
        return partials
    return partials.groupBy("city", *keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in aggregations)
    )


def missing_coordinates(daily: DataFrame) -> DataFrame:
    """Count the daily rows with missing coordinates for each affected city."""
    return (
        daily.filter("lon IS NULL")
        .groupBy("city")
        .agg(count("*").alias("missing_rows"))
    )
