"""Daily forecasting and imputation models, trained on data pooled across all cities.

Each model predicts the change from an ``anchor``, a recent value for the same city. Its features
are also within-city differences, so one model generalizes across climates and to unseen cities.
Missing features are filled with 0, meaning no difference.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofmonth,
    exp,
    expm1,
    greatest,
    isnotnull,
    lit,
    stddev,
    when,
)

from cityclimate.analytics.faults import IMPLAUSIBLE_TEMP_THRESHOLD
from cityclimate.analytics.series import date_range_window_sql, rolling_aggregate_sql
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import is_comfortable
from cityclimate.models.regression import LinearModel
from cityclimate.storage.scratch import checkpoint, materialize

# Start of the test set: dates on or after this one are predicted but never used for training.
TEST_START = "2024-09-01"

# Preprocessed readings for the models. Faulty values such as 99 degrees are evaluated, but not trained on.
_SIGNALS = {
    "low": f"if(abs(temp_low) < {IMPLAUSIBLE_TEMP_THRESHOLD}, temp_low, NULL)",
    "high": f"if(abs(temp_high) < {IMPLAUSIBLE_TEMP_THRESHOLD}, temp_high, NULL)",
    "smog": "log1p(if(aqi > 500, 500, aqi))",
    "wind": "if(wind_force > 12, 12, wind_force)",
    "rain": "int(contains(weather, '雨'))",
}

_CALENDAR_FEATURES = {
    "year_sine": "sin(2 * pi() * dayofyear(date) / 365.25D)",
    "year_cosine": "cos(2 * pi() * dayofyear(date) / 365.25D)",
}


def _signal_at_offset(signal: str, offset: int) -> str:
    """Return SQL for a city's signal ``offset`` days after the row's date."""
    return f"max({signal}) OVER {date_range_window_sql(offset, offset)}"


def _rolling_mean(signal: str, start_offset: int, end_offset: int) -> str:
    """Return SQL for a city's mean signal from ``start_offset`` to ``end_offset`` days after the row's date."""
    total, count = (
        rolling_aggregate_sql(f"{agg}({signal})", start_offset, end_offset)
        for agg in ("sum", "count")
    )
    return f"try_divide({total}, {count})"


def _clip(expr: str, limit: float) -> str:
    return f"greatest(-{limit}, least(coalesce({expr}, 0), {limit}))"


def _build_features(
    days: DataFrame, features: dict[str, str], **extra_cols: str
) -> DataFrame:
    """Select ``city``, ``date``, ``extra_cols`` and zero-filled ``features``, which may reference those columns."""
    signals_df = days.withColumns(
        {name: F.expr(signal) for name, signal in _SIGNALS.items()}
    )
    enriched_df = signals_df.withColumns(
        {name: F.expr(expr) for name, expr in extra_cols.items()}
    )
    return enriched_df.selectExpr(
        "city",
        "date",
        *extra_cols,
        *(f"double(coalesce({expr}, 0)) AS {name}" for name, expr in features.items()),
    )


def _log_to_aqi(log_aqi: Column) -> Column:
    """Convert a log1p-scaled value back to a non-negative air quality index."""
    return greatest(expm1(log_aqi), lit(0.0))


def forecast_lows(days: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """Return the ``predicted`` low for each test date from earlier days; ``baseline`` is the previous day's low."""
    features = {
        "day_before": f"{_signal_at_offset('low', -2)} - anchor",
        "last_week": f"{_rolling_mean('low', -7, -1)} - anchor",
        "last_week_clipped": _clip(f"{_rolling_mean('low', -7, -1)} - anchor", 6),
        "last_month": f"{_rolling_mean('low', -30, -1)} - anchor",
        "high_swing": _clip(
            f"{_signal_at_offset('high', -1)} - {_rolling_mean('high', -7, -1)}", 8
        ),
        **_CALENDAR_FEATURES,
    }
    fallback = _clip(_signal_at_offset("temp_low", -1), IMPLAUSIBLE_TEMP_THRESHOLD)
    anchor = f"coalesce({_signal_at_offset('low', -1)}, {_rolling_mean('low', -30, -1)}, {fallback})"
    features_df = _build_features(
        days,
        features,
        actual="temp_low",
        baseline=_signal_at_offset("temp_low", -1),
        anchor=anchor,
        target="low",
    )
    samples_df = checkpoint(features_df.dropna(subset=["actual", "baseline"]))
    is_test = col("date") >= test_start
    model = LinearModel.fit(
        samples_df.filter(~is_test), list(features), F.expr("target - anchor")
    )
    predicted = col("anchor") + model.predict()
    return samples_df.filter(is_test).select(
        "city", "date", "actual", "baseline", predicted.alias("predicted")
    )


def forecast_air_quality(days: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """Return the ``predicted`` AQI for each test date from earlier days; ``baseline`` is the previous day's AQI."""
    features = {
        "day_before": f"{_signal_at_offset('smog', -2)} - anchor",
        "last_week": f"{_rolling_mean('smog', -7, -1)} - anchor",
        "last_month": f"{_rolling_mean('smog', -30, -1)} - anchor",
        "wind_swing": f"{_signal_at_offset('wind', -1)} - {_rolling_mean('wind', -7, -1)}",
        "rained": _signal_at_offset("rain", -1),
        **_CALENDAR_FEATURES,
    }
    features_df = _build_features(
        days,
        features,
        actual="aqi",
        baseline=_signal_at_offset("aqi", -1),
        anchor=_signal_at_offset("smog", -1),
        target="smog",
    )
    samples_df = checkpoint(features_df.dropna(subset=["actual", "baseline"]))
    is_test = col("date") >= test_start
    model = LinearModel.fit(
        samples_df.filter(~is_test), list(features), F.expr("target - anchor")
    )
    predicted = _log_to_aqi(col("anchor") + model.predict())
    return samples_df.filter(is_test).select(
        "city", "date", "actual", "baseline", predicted.alias("predicted")
    )


def comfort_outlook(
    days: DataFrame, test_start: str = TEST_START, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the ``probability`` that each test date is comfortable, one week ahead.

    Forecasts the low and models its error as a logistic distribution with the standard deviation of
    the training residuals. ``baseline`` is the share of comfortable days in the training set.
    """
    features = {
        "latest": f"{_signal_at_offset('low', -7)} - anchor",
        "last_month": f"{_rolling_mean('low', -36, -7)} - anchor",
        "warmth": "anchor",
        **_CALENDAR_FEATURES,
        **{
            f"warmth_by_{name}": f"anchor * {expr}"
            for name, expr in _CALENDAR_FEATURES.items()
        },
    }
    anchor = f"coalesce({_rolling_mean('low', -13, -7)}, {_clip(_signal_at_offset('temp_low', -7), IMPLAUSIBLE_TEMP_THRESHOLD)})"
    labelled_df = days.withColumn(
        "outcome", when(isnotnull("temp_low"), is_comfortable().cast("int"))
    )
    features_df = _build_features(
        labelled_df,
        features,
        actual="outcome",
        earlier=_signal_at_offset("temp_low", -7),
        anchor=anchor,
        target="low",
    )
    samples_df = checkpoint(features_df.dropna(subset=["actual", "earlier"]))
    is_test = col("date") >= test_start
    train_df = samples_df.filter(~is_test)
    predicted_low = (
        col("anchor")
        + LinearModel.fit(train_df, list(features), F.expr("target - anchor")).predict()
    )
    base_rate, residual_std = train_df.agg(
        avg("actual"), F.round(stddev(col("target") - predicted_low), 4)
    ).first()
    scale = (residual_std or 1.0) * math.sqrt(3) / math.pi

    def logistic_cdf(threshold: float) -> Column:
        return 1 / (1 + exp((col("low") - threshold) / scale))

    # Lows are reported in whole degrees, so apply a half-degree continuity correction to each bound.
    probability = logistic_cdf(settings.comfort_high + 0.5) - logistic_cdf(
        settings.comfort_low - 0.5
    )
    forecast_df = samples_df.filter(is_test).withColumns(
        {"low": predicted_low, "baseline": lit(base_rate).cast("double")}
    )
    return forecast_df.select(
        "city", "date", "actual", "baseline", probability.alias("probability")
    )


def impute_air_quality(
    days: DataFrame, hidden_days: tuple[int, ...] = (5, 15, 25)
) -> DataFrame:
    """Return an ``estimate`` for each missing AQI value, based on the day's weather and the surrounding days.

    For evaluation, the AQI on the ``hidden_days`` of each month is masked first and returned as
    ``actual``. ``baseline`` is the city's monthly mean, falling back to the global mean.
    """
    is_held_out = dayofmonth("date").isin(list(hidden_days))
    masked_df = days.withColumns(
        {
            "withheld": when(is_held_out, col("aqi")),
            "aqi": when(~is_held_out, col("aqi")),
        }
    )
    day_offsets = {
        "two_before": -2,
        "before": -1,
        "today": 0,
        "after": 1,
        "two_after": 2,
    }
    features = {
        f"smog_{name}": f"{_signal_at_offset('smog', offset)} - anchor"
        for name, offset in day_offsets.items()
        if offset
    }
    for name in ("before", "today", "after"):
        features[f"wind_{name}"] = (
            f"{_signal_at_offset('wind', day_offsets[name])} - {_rolling_mean('wind', -15, -1)}"
        )
        features[f"rain_{name}"] = _signal_at_offset("rain", day_offsets[name])
    mean_before = _rolling_mean("smog", -15, -1)
    mean_after = _rolling_mean("smog", 1, 15)
    samples_df = _build_features(
        masked_df,
        features,
        actual="withheld",
        visible="aqi",
        month_mean="avg(aqi) OVER (PARTITION BY city, trunc(date, 'month'))",
        anchor=f"coalesce(({mean_before} + {mean_after}) / 2, {mean_before}, {mean_after})",
        target="smog",
    ).withColumn("step", F.expr("target - anchor"))
    # Collect training statistics as observed metrics in the same pass, so only rows to impute are materialized.
    metrics = [
        avg("visible"),
        F.round(avg("target"), 5),
        *LinearModel.sums(list(features), "step"),
    ]
    observation = Observation()
    observed_df = samples_df.observe(
        observation,
        *(metric.alias(f"total_{index}") for index, metric in enumerate(metrics)),
    )
    missing_df = materialize(
        observed_df.filter("visible IS NULL").drop("visible", "target", "step")
    )
    mean_aqi, mean_log_aqi, *sums = map(
        observation.get.get, (f"total_{index}" for index in range(len(metrics)))
    )
    model = LinearModel.solve(list(features), sums)
    return missing_df.select(
        "city",
        "date",
        "actual",
        coalesce("month_mean", lit(mean_aqi)).alias("baseline"),
        _log_to_aqi(
            coalesce("anchor", lit(mean_log_aqi or 0.0)) + model.predict()
        ).alias("estimate"),
    )
