"""Daily anomaly scores relative to each city and season."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from cityclimate.functions.dates import season
from cityclimate.functions.parsing import sky_conditions

# The SQL expression and prior standard deviation of each numeric measure.
_MEASURES = {
    "high": ("temp_high", 4.0),
    "low": ("temp_low", 4.0),
    "wind_force": ("double(wind_force)", 1.0),
    "air_quality": ("log1p(aqi)", 0.4),
}

# Measures scored conditionally on another: the low given the high, and air quality given wind force.
_CONDITIONED_ON = {"low": "high", "air_quality": "wind_force"}

# The weight of the prior as a pseudo-count of days, which stabilizes estimates for small samples.
_PRIOR_DAYS = 5

_CITY_SEASON_WINDOW = "OVER (PARTITION BY city, season)"


def _z_score(expr: str, prior_std: float) -> str:
    count = f"count({expr}) {_CITY_SEASON_WINDOW}"
    variance = f"({count} * var_pop({expr}) {_CITY_SEASON_WINDOW} + {_PRIOR_DAYS * prior_std**2}D) / ({count} + {_PRIOR_DAYS})"
    return f"({expr} - avg({expr}) {_CITY_SEASON_WINDOW}) / sqrt({variance})"


def _numeric_anomaly_score(name: str) -> str:
    """Return SQL for half the squared z-score, conditioned on the measure in ``_CONDITIONED_ON``, if any."""
    if name not in _CONDITIONED_ON:
        return f"pow(z_{name}, 2) / 2"
    z_col = f"z_{name}"
    given_col = f"z_{_CONDITIONED_ON[name]}"
    sum_squares = f"sum(({z_col} * {z_col} + {given_col} * {given_col}) / 2) {_CITY_SEASON_WINDOW}"
    correlation = f"(sum({z_col} * {given_col}) {_CITY_SEASON_WINDOW} / ({sum_squares} + {_PRIOR_DAYS}))"
    return f"coalesce(pow({z_col} - {correlation} * {given_col}, 2) / (1 - pow({correlation}, 2)), pow({z_col}, 2)) / 2"


def _categorical_anomaly_score(name: str) -> str:
    """Return SQL for the log frequency ratio of the season's most common category to the row's category."""
    return f"ln(try_divide(max({name}_days) {_CITY_SEASON_WINDOW}, {name}_days))"


def score_days(days: DataFrame) -> DataFrame:
    """Return each day's anomaly ``score`` and its largest contributor, ``main_cause``.

    Distributions are fitted per city and season: a Gaussian for the high and low, another for wind
    force and air quality, and the frequencies of sky conditions and wind directions. The score is the
    negative log-likelihood relative to the most likely day. It is about 4 on a typical day and rarely
    above 12; missing measures contribute 0.
    """
    categories = {
        "sky": get(sky_conditions("weather"), 0),
        "wind_direction": col("wind_dir"),
    }
    standardised_df = days.withColumns({"season": season(), **categories}).selectExpr(
        "city",
        "date",
        "season",
        *(
            f"{_z_score(expr, prior_std)} AS z_{name}"
            for name, (expr, prior_std) in _MEASURES.items()
        ),
        *(
            f"count({name}) OVER (PARTITION BY city, season, {name}) AS {name}_days"
            for name in categories
        ),
    )
    score_exprs = {name: _numeric_anomaly_score(name) for name in _MEASURES} | {
        name: _categorical_anomaly_score(name) for name in categories
    }
    scores_df = standardised_df.selectExpr(
        "city",
        "date",
        "season",
        *(
            f"nanvl(coalesce({expr}, 0D), 0D) AS {name}"
            for name, expr in score_exprs.items()
        ),
    )
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in score_exprs)
    return scores_df.selectExpr(
        "city",
        "date",
        "season",
        f"{' + '.join(score_exprs)} AS score",
        f"CASE greatest({', '.join(score_exprs)}) WHEN 0 THEN NULL {when_clauses} END AS main_cause",
    )
