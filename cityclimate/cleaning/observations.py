"""Parse raw rows into typed observations and deduplicate them by city and date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions import parsing
from cityclimate.functions.comfort import comfort_label
from cityclimate.operators.filters import filter_not_null
from cityclimate.operators.ordering import top_k_per_group
from cityclimate.storage.layout import CityLayout

CITY_DAY_COLUMNS = [
    "city",
    "date",
    "row_id",
    "temp_high",
    "temp_low",
    "weather",
    "wind_dir",
    "wind_force",
    "aqi",
    "comfort",
]


def with_city(df: DataFrame) -> DataFrame:
    """Add ``city``, the normalised form of the folder name ``city_raw``."""
    return df.withColumn("city", parsing.city_name("city_raw"))


def _with_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parsing.observation_date("date_raw"))


def _with_parsed_columns(raw: DataFrame, settings: Settings) -> DataFrame:
    parsed_columns = {
        "weekday": parsing.weekday("date_raw"),
        "temp_high": parsing.temperature("high_raw"),
        "temp_low": parsing.temperature("low_raw"),
        "wind_dir": parsing.wind_direction("wind_raw"),
        "wind_force": parsing.wind_force("wind_raw"),
        "aqi": parsing.air_quality("aqi_raw"),
    }
    return (
        with_city(raw)
        .withColumns(parsed_columns)
        .withColumn("comfort", comfort_label("temp_low", settings))
    )


def parse(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the city, date, measurements and comfort label to raw rows. No row is dropped."""
    return _with_parsed_columns(_with_date(raw), settings)


def parse_dated(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Like ``parse``, but drop rows with a null date. Date filters apply before other columns are parsed."""
    return _with_parsed_columns(filter_not_null(_with_date(raw), "date"), settings)


def _deduplicate_city_days(df: DataFrame) -> DataFrame:
    return top_k_per_group(
        df, ["city", "date"], [desc("received_at"), desc("row_id")], 1
    ).drop("rank")


def _parse_and_partition_by_city(raw: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``parse_dated`` and repartition by city, deduplicating hot keys first to bound partition size."""
    layout = CityLayout.measure(with_city(raw))
    if not layout.hot:
        return parse_dated(raw, settings).repartition(layout.buckets, "city")
    is_hot_key = parsing.city_name("city_raw").isin(list(layout.hot)).eqNullSafe(True)
    hot_key_rows, other_rows = (
        parse_dated(raw.filter(condition), settings)
        for condition in (is_hot_key, ~is_hot_key)
    )
    return other_rows.unionByName(_deduplicate_city_days(hot_key_rows)).repartition(
        layout.buckets, "city"
    )


def get_latest_city_days(
    raw: DataFrame, settings: Settings = DEFAULTS, by_city: bool = False
) -> DataFrame:
    """Return the latest row per city and date, by ``received_at`` then ``row_id``, without merging rows.

    Rows are deduplicated map-side first, so a very large folder adds little shuffle data, and that
    data is distributed by date.

    ``by_city`` returns the same rows partitioned by city and sorted by date, so per-city windows
    avoid a second shuffle. This triggers one eager scan of the folder names.
    """
    return _deduplicate_city_days(
        _parse_and_partition_by_city(raw, settings)
        if by_city
        else parse_dated(raw, settings)
    ).select(*CITY_DAY_COLUMNS)
