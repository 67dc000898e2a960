"""Column expressions for months, weeks and seasons."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cityclimate.config import DEFAULTS, Settings


def year_month(date: str = "date") -> Column:
    """Format a date as YYYY-MM, e.g. ``2024-05``."""
    return expr(f"left(string({date}), 7)")


def month_number(month: str = "year_month") -> Column:
    """Extract the month from a YYYY-MM string as an integer."""
    return expr(f"int(right({month}, 2))")


def year_number(month: str = "year_month") -> Column:
    """Extract the year from a YYYY-MM string as an integer."""
    return expr(f"int(left({month}, 4))")


def month_label(month: str = "year_month") -> Column:
    """Format a month as a chart label, e.g. ``2024-05`` becomes ``2024年05月``."""
    return expr(f"replace({month}, '-', '年') || '月'")


def in_reporting_period(settings: Settings = DEFAULTS, date: str = "date") -> Column:
    """Return whether a date falls within the twelve-month reporting period."""
    return expr(
        f"{date} >= DATE '{settings.period_start}-01' AND {date} <= last_day('{settings.period_end}-01')"
    )


def count_distinct_days_in_month(date: str = "date") -> Column:
    """Count the distinct dates in a group using a bitmask. All dates must be in the same month."""
    return expr(f"bit_count(bit_or(shiftleft(1L, day({date}))))")


def week_start(date: str = "date") -> Column:
    """Return the Monday on or before a date."""
    return expr(f"date_sub({date}, weekday({date}))")


def season(date: str = "date") -> Column:
    """Return the northern hemisphere meteorological season; spring is March to May."""
    return expr(
        f"elt(int(month({date}) % 12 DIV 3) + 1, 'winter', 'spring', 'summer', 'autumn')"
    )


def season_year(date: str = "date") -> Column:
    """Return the year of a date's season. December belongs to the next year's winter."""
    return expr(f"year({date}) + int(month({date}) = 12)")
