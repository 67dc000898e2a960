"""Comfort classification, based only on the daily low temperature."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr

from cityclimate.config import DEFAULTS, Settings

# Comfort labels and their scores on the comfort calendar.
COLD = "较冷"
COMFORTABLE = "舒适"
HOT = "较热"
UNKNOWN = "Unknown"
SCORES = {COLD: 2, COMFORTABLE: 5, HOT: 3}


def comfort_label(low: str, settings: Settings = DEFAULTS) -> Column:
    """Return the comfort label for a daily low. The comfortable range includes both bounds."""
    return expr(f"""CASE WHEN {low} IS NULL THEN '{UNKNOWN}'
                 WHEN {low} < double('{settings.comfort_low}') THEN '{COLD}'
                 WHEN {low} > double('{settings.comfort_high}') THEN '{HOT}'
                 ELSE '{COMFORTABLE}' END""")


def is_comfortable(label: str = "comfort") -> Column:
    """Return whether the label is ``COMFORTABLE``."""
    return expr(f"{label} = '{COMFORTABLE}'")


def count_comfortable(label: str = "comfort") -> Column:
    """Count the rows in a group that are labelled ``COMFORTABLE``."""
    return count_if(is_comfortable(label))


def comfort_score(label: str = "comfort") -> Column:
    """Return the calendar score for a label, or null if the label is unknown."""
    branches = " ".join(f"WHEN '{name}' THEN {score}" for name, score in SCORES.items())
    return expr(f"CASE {label} {branches} END")


def is_comfortable_month(comfort_days: str = "comfort_days") -> Column:
    """Return whether a city-month has more than one comfortable day."""
    return expr(f"{comfort_days} > 1")


def mean_temperature(high: str = "temp_high", low: str = "temp_low") -> Column:
    """Return the mean of the daily high and low, or null if either is null."""
    return expr(f"({high} + {low}) / 2")
