"""Data quality checks for invalid, late-arriving, duplicated and dropped input rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from cityclimate.cleaning.lookups import Lookups, filter_valid_coordinates
from cityclimate.cleaning.observations import parse_dated, with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import InvalidInput
from cityclimate.functions import parsing
from cityclimate.functions.comfort import count_comfortable
from cityclimate.functions.dates import count_distinct_days_in_month, year_month
from cityclimate.functions.geo import is_valid_coordinate
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import materialize


def _validation_rules() -> list[tuple[str, str, Column]]:
    """Return the validation rules as (column name, reason, failure condition) tuples.

    A temperature is invalid if it is non-empty but not numeric, and a date if it is well-formed but
    not a real calendar date. Any other unparseable value is treated as missing.
    """
    temperature_rules = [
        (
            column,
            "not_a_number",
            (col(column) != "") & parsing.temperature(column).isNull(),
        )
        for column in ("high_raw", "low_raw")
    ]
    is_invalid_date = (
        parsing.observation_date("date_raw").isNull()
        & parsing.weekday("date_raw").isNotNull()
    )
    return [*temperature_rules, ("date_raw", "impossible_date", is_invalid_date)]


def with_validation_status(raw: DataFrame) -> DataFrame:
    """Add ``verdict``: ``quarantined`` if the row fails any validation rule, otherwise ``accepted``."""
    has_violation = reduce(or_, (condition for _, _, condition in _validation_rules()))
    return raw.withColumn(
        "verdict", when(has_violation, "quarantined").otherwise("accepted")
    )


def find_violations(raw: DataFrame) -> DataFrame:
    """Return one row per invalid value, with its ``row_id``, ``column_name``, ``raw_value`` and ``reason``."""
    violations = [
        when(
            condition,
            expr(
                f"struct('{column}' AS column_name, {column} AS raw_value, '{reason}' AS reason)"
            ),
        )
        for column, reason, condition in _validation_rules()
    ]
    return raw.select("row_id", inline(array_compact(array(*violations))))


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``InvalidInput`` with a sample violation if ``find_violations`` returned any rows."""
    for row in violations.take(1):
        raise InvalidInput(
            f"row {row.row_id}: {row.column_name} is {row.raw_value!r} ({row.reason})"
        )


def reconcile_row_counts(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Reconcile each city's raw row count with the number of rows included in the rollups.

    In every row, raw_rows + added_rows = no_province_rows + no_date_rows + counted_rows.
    """
    folder_counts = raw.groupBy("city_raw").agg(
        count("*").alias("rows"),
        count(parsing.observation_date("date_raw")).alias("dated"),
    )
    coordinate_counts = lookups.coordinates.groupBy("city_raw").agg(
        count("*").alias("copies")
    )
    joined = join_lookup(
        with_city(folder_counts), coordinate_counts, "city_raw"
    ).fillna(1, "copies")
    city_counts = joined.groupBy("city").agg(
        count("*").alias("folders"),
        F.sum("rows").alias("raw_rows"),
        expr("sum(rows * copies) AS daily"),
        expr("sum(dated * copies) AS dated"),
    )
    return join_lookup(city_counts, lookups.provinces, "city").selectExpr(
        "city",
        "folders",
        "raw_rows",
        "daily - raw_rows AS added_rows",
        "if(province IS NULL, daily, 0) AS no_province_rows",
        "if(province IS NULL, 0, daily - dated) AS no_date_rows",
        "if(province IS NULL, 0, dated) AS counted_rows",
    )


def find_duplicate_days(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return duplicate (city, date) keys with counts of rows, files, versions and extra comfort days.

    Distinct counts are expensive, so a first pass finds the city-months that have more rows than
    days. It tracks days in a bitmask, which needs one integer per month regardless of row count.
    """
    parsed = parse_dated(raw, settings).withColumn(
        "city_month", xxhash64("city", trunc("date", "month"))
    )
    month_counts = parsed.groupBy("city_month").agg(
        expr("count(*) AS rows"), count_distinct_days_in_month().alias("days")
    )
    # A hash collision is harmless: it only passes extra rows to the exact aggregation.
    months_with_duplicates = materialize(
        month_counts.filter("rows > days").select("city_month")
    )
    candidates = join_lookup(
        parsed, months_with_duplicates, "city_month", "inner", spread_by="row_id"
    )
    day_counts = candidates.groupBy("city", "date").agg(
        count("*").alias("row_count"),
        count_distinct("city_raw", "file_name").alias("files"),
        count_distinct(struct("temp_high", "temp_low", "aqi")).alias("versions"),
        greatest(count_comfortable() - 1, lit(0)).alias("extra_comfort_days"),
    )
    return day_counts.filter("row_count > 1")


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Compute each month's median, p95 and maximum arrival delay, in days after month end.

    The quantiles are exact and are computed from row counts per whole day of delay.
    """
    delays = parse_dated(raw).selectExpr(
        "last_day(date) AS month_end", "datediff(received_at, month_end) AS delay"
    )
    window = Window.partitionBy("month_end")
    totals = {
        "total": F.sum("count").over(window),
        "arrived": F.sum("count").over(window.orderBy("delay")),
    }
    histogram = delays.groupBy("month_end", "delay").count().withColumns(totals)
    return histogram.groupBy(year_month("month_end").alias("year_month")).agg(
        F.sum("count").alias("row_count"),
        expr("min(delay) FILTER (WHERE 100 * arrived >= 50 * total) AS median_delay"),
        expr("min(delay) FILTER (WHERE 100 * arrived >= 95 * total) AS p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def validate_coordinate_sheet(sheet: DataFrame) -> DataFrame:
    """Return invalid coordinate sheet rows with their raw values and the first failed check as ``fault``.

    The fault is ``unreadable``, ``unnamed``, ``swapped``, ``off_globe`` or ``placeholder`` for (0, 0).
    Later valid rows with the same name are ``repeated`` or ``conflicting``; both duplicate the city's daily rows.
    """
    valid_rows = filter_valid_coordinates(sheet).toDF(
        "sheet_row", "name", "east", "north"
    )
    first_rows = valid_rows.groupBy("name").agg(
        F.min(struct("sheet_row", "east", "north")).alias("first")
    )
    parsed_columns = {
        "name": parsing.strip("city_raw"),
        "east": parsing.number("lon"),
        "north": parsing.number("lat"),
    }
    joined = join_lookup(
        sheet.withColumns(parsed_columns), first_rows, "name", spread_by="sheet_row"
    )
    fault = (
        when(expr("east IS NULL OR north IS NULL"), "unreadable")
        .when(expr("name IS NULL OR name = ''"), "unnamed")
        .when(
            ~is_valid_coordinate("east", "north"),
            when(is_valid_coordinate("north", "east"), "swapped").otherwise(
                "off_globe"
            ),
        )
        .when(expr("east = 0 AND north = 0"), "placeholder")
        .when(expr("east != first.east OR north != first.north"), "conflicting")
        .when(expr("sheet_row != first.sheet_row"), "repeated")
    )
    return joined.select(*sheet.columns, fault.alias("fault")).filter(
        "fault IS NOT NULL"
    )
