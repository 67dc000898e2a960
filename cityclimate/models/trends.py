"""A linear trend plus annual seasonality, fitted to each city's temperatures by least squares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit

from cityclimate.functions.comfort import mean_temperature

# Time is measured in years since this date. A city's ``level`` is its intercept at this date.
ORIGIN_DATE = "2024-01-01"


def _feature_exprs(date_expr: str) -> dict[str, str]:
    """Return SQL for a date's features: time ``t``, and the sine ``s`` and cosine ``c`` of the annual cycle."""
    years = f"(datediff({date_expr}, DATE '{ORIGIN_DATE}') / 365.25D)"
    return {
        "t": years,
        "s": f"sin(2 * pi() * {years})",
        "c": f"cos(2 * pi() * {years})",
    }


def _covariance(a: str, b: str) -> str:
    return f"cov_{min(a, b)}{max(a, b)}"


def _determinant(columns: str) -> str:
    """Return SQL for the determinant of the covariances of t, s and c with three single-letter ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in "tsc"
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def seasonal_trends(
    days: DataFrame, forecast_date: str, min_days: int = 300
) -> DataFrame:
    """Return each city's level, trend per year, seasonal amplitude, RMSE and forecast for ``forecast_date``.

    A single aggregation computes each city's covariances, and Cramer's rule solves for its three
    slopes, so all cities are fitted together without collecting daily rows to the driver.
    """
    features = {name: F.expr(expr) for name, expr in _feature_exprs("date").items()}
    readings_df = days.withColumns({**features, "y": mean_temperature()}).filter(
        "y IS NOT NULL"
    )
    moments_df = readings_df.groupBy("city").agg(
        count("*").alias("days"),
        *(avg(name).alias(f"mean_{name}") for name in "tscy"),
        *(
            covar_pop(a, b).alias(_covariance(a, b))
            for a, b in combinations_with_replacement("tscy", 2)
        ),
    )
    slopes = {
        f"slope_{name}": F.expr(
            f"try_divide({_determinant('tsc'.replace(name, 'y'))}, {_determinant('tsc')})"
        )
        for name in features
    }
    fitted_df = moments_df.filter(col("days") >= min_days).withColumns(
        {**slopes, "target": lit(forecast_date)}
    )

    def weighted_sum_sql(exprs: dict[str, str]) -> str:
        return (
            "("
            + " + ".join(f"slope_{name} * {expr}" for name, expr in exprs.items())
            + ")"
        )

    explained_variance = weighted_sum_sql(
        {name: _covariance(name, "y") for name in features}
    )
    return fitted_df.selectExpr(
        "city",
        "days",
        f"mean_y - {weighted_sum_sql({name: f'mean_{name}' for name in features})} AS level",
        "slope_t AS trend",
        "hypot(slope_s, slope_c) AS amplitude",
        f"sqrt(abs(cov_yy - {explained_variance})) AS rmse",
        f"level + {weighted_sum_sql(_feature_exprs('date(target)'))} AS forecast",
    )
