"""Spatial interpolation of comfort shares for unobserved cities from nearby observed ones.

Each month's shares are smoothed on grids from continental to local resolution. Each grid's estimate shrinks
towards the coarser one where data is sparse, so a remote city falls back on its latitude band and then on the
monthly mean. A regression learns the weight of each grid from leave-one-out estimates for the observed cities.
Cities are joined to grid nodes rather than to each other, so the cost is linear in the number of cities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, map_from_arrays

from cityclimate.models.regression import LinearModel
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import materialize

# Grid spacings in degrees of (longitude, latitude). Climate changes fastest with latitude.
GRIDS = ((720, 8), (720, 2), (12, 2), (3, 1), (0.5, 0.25))

# The total city weight at which a grid's own mean and the coarser estimate are weighted equally.
_PRIOR_WEIGHT = 0.25

_CELL = ["city", "year_month"]
_NODE = ["year_month", "grid", "east", "north"]


def _explode_to_grid_nodes(city_months_df: DataFrame) -> DataFrame:
    """Explode each row to its four surrounding nodes in every grid, with a bilinear interpolation ``weight``."""
    corners = ", ".join(
        f"({grid} AS grid, lon / {lon_step} AS x, lat / {lat_step} AS y, {dx} AS dx, {dy} AS dy)"
        for grid, (lon_step, lat_step) in enumerate(GRIDS)
        for dx in (0, 1)
        for dy in (0, 1)
    )
    return city_months_df.selectExpr("*", f"inline(array({corners}))").selectExpr(
        "* EXCEPT (lon, lat, x, y, dx, dy)",
        "floor(x) + dx AS east",
        "floor(y) + dy AS north",
        "(1 - abs(x - east)) * (1 - abs(y - north)) AS weight",
    )


def _with_smoothed_shares(city_months_df: DataFrame) -> DataFrame:
    """Add ``smoothed_<grid>`` columns: each grid's leave-one-out estimate from other cities' ``visible`` shares."""
    node_aggs = F.sum("weight").alias("mass"), F.expr("sum(weight * visible) AS total")
    nodes_df = materialize(
        _explode_to_grid_nodes(city_months_df.filter("visible IS NOT NULL"))
        .groupBy(*_NODE)
        .agg(*node_aggs)
    )
    leave_one_out = {
        "mass": "mass - if(visible IS NULL, 0, weight)",
        "total": "total - coalesce(weight * visible, 0)",
    }
    grid_aggs = (
        F.expr(
            f"coalesce(sum(weight * ({expr})) FILTER (WHERE grid = {grid}), 0) AS {name}_{grid}"
        )
        for grid in range(len(GRIDS))
        for name, expr in leave_one_out.items()
    )
    joined_df = join_lookup(
        _explode_to_grid_nodes(city_months_df), nodes_df, _NODE, spread_by="city"
    )
    smoothed_df = joined_df.groupBy(*_CELL, "visible", "actual", "baseline").agg(
        *grid_aggs
    )
    prior_col = "baseline"
    for grid in range(len(GRIDS)):
        estimate = F.expr(
            f"(total_{grid} + {_PRIOR_WEIGHT} * {prior_col}) / (mass_{grid} + {_PRIOR_WEIGHT})"
        )
        smoothed_df = smoothed_df.withColumn(prior_col := f"smoothed_{grid}", estimate)
    return smoothed_df


def estimate_shares(shares_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each city and month without a visible share, in months that have at least one.

    ``shares_df`` has ``city``, ``month`` and ``share``. ``positions_df`` has ``city``, ``lon``, ``lat`` and ``hidden``.
    Hidden cities' shares are held out and returned only as ``actual``. ``baseline`` is the month's mean visible share.
    """
    observed_df = shares_df.join(positions_df, "city").selectExpr(
        "city",
        "month AS year_month",
        "if(hidden, NULL, share) AS visible",
        "if(hidden, share, NULL) AS actual",
    )
    observed_df = materialize(observed_df)
    # Safe to collect: there is only one row per month.
    monthly_means = dict(
        observed_df.filter("visible IS NOT NULL")
        .groupBy("year_month")
        .avg("visible")
        .collect()
    )
    baseline_map = map_from_arrays(
        lit(list(monthly_means)), lit(list(monthly_means.values()))
    ).cast("map<string, double>")
    city_months_df = positions_df.select(
        "city", "lon", "lat", explode(baseline_map).alias("year_month", "baseline")
    )
    smoothed_df = materialize(
        _with_smoothed_shares(
            materialize(city_months_df.join(observed_df, _CELL, "left"))
        )
    )
    model = LinearModel.fit(
        smoothed_df,
        ["baseline", *(f"smoothed_{grid}" for grid in range(len(GRIDS)))],
        col("visible"),
    )
    estimate = F.round(greatest(lit(0.0), least(lit(1.0), model.predict())), 6)
    return smoothed_df.filter("visible IS NULL").select(
        *_CELL, "actual", "baseline", estimate.alias("estimate")
    )
