"""City months: temperature, wind, air quality and comfortable days.

A month is first a *tally* of sums, counts and extremes. Tallies can be merged in any order, so
the same code serves a stored daily table, raw rows that are counted before they are located,
and loads that are added to a stored month. ``publish`` merges them into rounded figures.

Every row counts, repeats too, so a month may have more than 31 comfortable days. Rows without
a date or a province are left out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, trunc

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import parse, parse_dated, with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import COMFORTABLE, count_comfortable
from cityclimate.functions.dates import year_month
from cityclimate.functions.parsing import air_quality
from cityclimate.functions.rounding import round_exact, round_scaled, stable_mean
from cityclimate.operators.ordering import add_row_number
from cityclimate.schemas import MEASURES, WIND_DIRECTIONS

KEYS = ["city", "province", "year_month"]


def _partial_agg_specs() -> dict[str, tuple[str, str]]:
    """Each part of a tally: how it is taken from days, and the aggregate that merges two of it."""
    parts = {
        "days": ("count(*)", "sum"),
        "comfort_days": (f"count_if(comfort = '{COMFORTABLE}')", "sum"),
        "highest": ("max(temp_high)", "max"),
        "lowest": ("min(temp_low)", "min"),
    }
    for name, value in {"high": "temp_high", "low": "temp_low", "aqi": "aqi"}.items():
        parts[f"{name}_sum"] = (f"sum({value})", "sum")
        parts[f"{name}_count"] = (f"count({value})", "sum")
    for suffix in WIND_DIRECTIONS:
        windward = f"FILTER (WHERE from_{suffix})"
        parts[f"wind_{suffix}_days"] = (f"count(*) {windward}", "sum")
        parts[f"force_{suffix}_sum"] = (f"sum(double(wind_force)) {windward}", "sum")
        parts[f"force_{suffix}_count"] = (f"count(wind_force) {windward}", "sum")
    return parts


_PARTIAL_AGG_SPECS = _partial_agg_specs()
_AGG_BUFFER_TYPES = {
    name: "bigint" if aggregate.startswith("count") else "double"
    for name, (aggregate, _) in _PARTIAL_AGG_SPECS.items()
}
AGG_BUFFER_DDL = ", ".join(f"{name} {kind}" for name, kind in _AGG_BUFFER_TYPES.items())

# ``origin`` is the first row of the month, with the coordinates that the month takes from it.
PARTIAL_AGG_TYPES = {
    "origin": "struct<id bigint, sheet_row bigint, lon double, lat double>"
} | _AGG_BUFFER_TYPES


def _preaggregate(days: DataFrame, *keys: str, **further: Column) -> DataFrame:
    """Count dated rows by keys and month. All buffers are numbers, so this is a hash aggregate."""
    parts = (
        expr(f"{aggregate} AS {name}")
        for name, (aggregate, _) in _PARTIAL_AGG_SPECS.items()
    )
    # A north-east wind also counts as a north wind and as an east wind.
    winds = {
        f"from_{suffix}": expr(f"contains(wind_dir, '{way}')")
        for suffix, way in WIND_DIRECTIONS.items()
    }
    months = days.withColumns(winds).groupBy(
        *keys, trunc("date", "month").alias("month")
    )
    named = (aggregate.alias(name) for name, aggregate in further.items())
    return months.agg(F.min("id").alias("id"), *parts, *named).withColumn(
        "year_month", year_month("month")
    )


def _counted(located: DataFrame, *further: str) -> DataFrame:
    origin = struct("id", "sheet_row", "lon", "lat").alias("origin")
    return located.filter("province IS NOT NULL").select(
        *KEYS, origin, *_PARTIAL_AGG_SPECS, *further
    )


def preaggregate_daily(daily: DataFrame) -> DataFrame:
    """The tallies of a daily table that has its ``sheet_row``. A city month may have several."""
    days = daily.filter("date IS NOT NULL").withColumn("aqi", air_quality("aqi_raw"))
    return _counted(_preaggregate(days, "city", "province", "sheet_row", "lon", "lat"))


def preaggregate_folders(
    raw: DataFrame,
    settings: Settings,
    *keys: str,
    keep_undated: bool = False,
    **further: Column,
) -> DataFrame:
    """The tallies of raw rows per folder, further ``keys`` and month, with their least ``row_id`` as ``id``."""
    days = (parse if keep_undated else parse_dated)(raw, settings).withColumnRenamed(
        "row_id", "id"
    )
    return _preaggregate(days, "city_raw", *keys, **further).drop("month")


def locate_partial_aggs(
    tallies: DataFrame, lookups: Lookups, spread_by: str | None = None
) -> DataFrame:
    """Turn tallies of folders into tallies of city months. See ``Lookups.locate`` for ``spread_by``."""
    return _counted(lookups.locate(with_city(tallies), spread_by))


def locate_by_folder(
    tallies: DataFrame, folders: DataFrame, lookups: Lookups
) -> DataFrame:
    """``locate_tallies``, where large lookups are first combined for these ``folders``, so that one join does."""
    if lookups.are_small():
        return locate_partial_aggs(tallies, lookups)
    places = lookups.locate(with_city(folders.select("city_raw").distinct()))
    return _counted(tallies.join(places, "city_raw"))


def preaggregate_observations(
    raw: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS, **further: Column
) -> DataFrame:
    """Tallies with the same totals, straight from raw rows.

    Rows are counted per folder and month where they are read, and only those counts meet the
    lookups. No observation is shuffled, however large the lookups or one folder may be.

    ``further`` aggregates are taken in the same pass, from rows whose ``row_id`` is named ``id``.
    """
    return _counted(
        lookups.locate(with_city(preaggregate_folders(raw, settings, **further))),
        *further,
    )


def comfort_months(
    raw: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Only the keys and ``comfort_days`` of the monthly table, counted in the same way by a much smaller plan."""
    folders = parse_dated(raw, settings).groupBy(
        "city_raw", trunc("date", "month").alias("month")
    )
    located = lookups.locate(
        with_city(folders.agg(count_comfortable().alias("days")))
    ).filter("province IS NOT NULL")
    months = located.groupBy(
        "city", "province", year_month("month").alias("year_month")
    )
    return months.agg(F.sum("days").alias("comfort_days"))


def merge_agg_exprs() -> list[Column]:
    """The aggregates that merge the parts of several tallies."""
    return [
        expr(f"{merge}({name}) AS {name}")
        for name, (_, merge) in _PARTIAL_AGG_SPECS.items()
    ]


def merge_partial_aggs(tallies: DataFrame, *further: Column) -> DataFrame:
    """One tally per city month, with any ``further`` aggregates."""
    return tallies.groupBy(*KEYS).agg(
        *further, F.min("origin").alias("origin"), *merge_agg_exprs()
    )


def with_measures(tallies: DataFrame) -> DataFrame:
    """Add the published measures, rounded to two decimals, beside the parts of each merged tally."""
    means = {
        f"{name}_mean": stable_mean(f"{name}_sum", f"{name}_count")
        for name in ("high", "low", "aqi")
    }
    figures = {
        "lon": round_exact("origin.lon", 2),
        "lat": round_exact("origin.lat", 2),
        "aqi": round_exact("aqi_mean", 2),
        "temp_max": round_scaled("highest", 2),
        "temp_min": round_scaled("lowest", 2),
        "temp_mean": round_scaled("(high_mean + low_mean) / 2", 2),
    }
    for suffix in WIND_DIRECTIONS:
        force = f"coalesce(try_divide(force_{suffix}_sum, force_{suffix}_count), 0D)"
        figures[f"wind_freq_{suffix}"] = round_scaled(
            f"wind_{suffix}_days / days * 100", 2
        )
        figures[f"wind_force_{suffix}"] = round_exact(force, 2)
    return tallies.withColumns(means).withColumns(figures)


def publish(tallies: DataFrame, *further: Column) -> DataFrame:
    """The monthly table without its ``id``, and any ``further`` columns made of the merged parts."""
    return with_measures(merge_partial_aggs(tallies)).select(*KEYS, *MEASURES, *further)


def monthly_table(tallies: DataFrame, *further: Column) -> DataFrame:
    """The monthly table, numbered by city, province and month. One shuffle both merges and sorts."""
    return add_row_number(publish(tallies.repartitionByRange(*KEYS), *further), KEYS)


def wind_by_direction(tallies: DataFrame) -> DataFrame:
    """Eight rows per city month: each direction's days, their percentage and their mean force."""
    directions = ", ".join(
        f"'{direction}', wind_{suffix}_days, wind_freq_{suffix}, wind_force_{suffix}"
        for suffix, direction in WIND_DIRECTIONS.items()
    )
    return with_measures(merge_partial_aggs(tallies)).selectExpr(
        *KEYS,
        f"stack({len(WIND_DIRECTIONS)}, {directions}) AS (direction, matches, frequency, force)",
    )
