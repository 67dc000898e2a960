"""Sensor fault detection for readings that parse but are invalid. ``days`` has one row per city and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, unix_date

from cityclimate.analytics.series import date_span_aggs

# Temperatures whose absolute value reaches this threshold are treated as sensor faults.
IMPLAUSIBLE_TEMP_THRESHOLD = 60


def find_fault_periods(days: DataFrame, stuck_days: int = 5) -> DataFrame:
    """Find runs of consecutive dates with the same ``fault``, for reporting to station maintainers.

    A day is ``implausible`` if either absolute temperature reaches ``IMPLAUSIBLE_TEMP_THRESHOLD``,
    otherwise ``swapped`` if its low exceeds its high. The remaining days are ``stuck`` if both
    temperatures are unchanged for at least ``stuck_days`` days.
    """
    candidates = days.selectExpr(
        "city",
        "date",
        f"""CASE WHEN greatest(abs(temp_high), abs(temp_low)) >= {IMPLAUSIBLE_TEMP_THRESHOLD} THEN 'implausible'
                 WHEN temp_low > temp_high THEN 'swapped'
                 WHEN temp_low <= temp_high THEN 'stuck' END AS fault""",
        "if(fault = 'stuck', temp_high, NULL) AS high",
        "if(fault = 'stuck', temp_low, NULL) AS low",
    )
    group_keys = ["city", "fault", "high", "low"]
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy(*group_keys).orderBy("date")
    )
    runs = (
        candidates.filter("fault IS NOT NULL")
        .withColumn("run", run_id)
        .groupBy(*group_keys, "run")
        .agg(*date_span_aggs())
    )
    return runs.filter(f"fault != 'stuck' OR days >= {stuck_days}").drop(
        "high", "low", "run"
    )
