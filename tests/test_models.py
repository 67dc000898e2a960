"""Tests that compare models with NumPy reference fits, and forecasts with their baselines on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from cityclimate.cleaning.queries import latest_city_day
from cityclimate.definitions import load_definition, inline_dependencies
from cityclimate.models import effects, forecasts, queries, unobserved, unusual
from cityclimate.storage.scratch import materialize
from tests.support import (
    assert_rows_close,
    run_sql,
    get_sample_archive_path,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_archive_path("sf0.01")


@pytest.fixture(scope="module")
def days(data_dir) -> pd.DataFrame:
    daily_pdf = run_sql(data_dir, load_definition("latest_city_day")).to_pandas(
        date_as_object=False
    )
    return daily_pdf.assign(
        mid=(daily_pdf.temp_high + daily_pdf.temp_low) / 2,
        month=daily_pdf.date.dt.strftime("%Y-%m"),
    )


@pytest.fixture(scope="module")
def courses(days) -> pd.DataFrame:
    return days.pivot_table("mid", "city", days.date.dt.month).dropna()


@pytest.fixture(scope="module")
def awkward_days(spark, awkward):
    return materialize(latest_city_day(spark, awkward))


def index_by_city_date(df) -> pd.DataFrame:
    pdf = (
        df
        if isinstance(df, pd.DataFrame)
        else df.toArrow().to_pandas(date_as_object=False)
    )
    return (
        pdf.astype({"date": "datetime64[s]"}).set_index(["city", "date"]).sort_index()
    )


def with_lagged_value(days: pd.DataFrame, column: str, lag: int) -> pd.DataFrame:
    """Add ``column`` lagged by ``lag`` days as ``earlier``, keeping only rows where both values are present."""
    lagged_pdf = days.assign(
        date=days.date + pd.Timedelta(days=lag), earlier=days[column]
    )[["city", "date", "earlier"]]
    return days.merge(lagged_pdf).dropna(subset=[column, "earlier"])


def test_climate_zones_converge_with_lower_inertia_than_equal_size_bins(
    spark, data_dir, courses
):
    result = (
        queries.climate_zones(spark, data_dir).toPandas().set_index("city").sort_index()
    )
    assert list(result.index) == list(courses.index)
    centroids = courses.groupby(result.zone).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.mean(axis=1).is_monotonic_increasing
    )
    distances = np.linalg.norm(courses.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(result.mean_temp, courses.mean(axis=1))
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.zone - 1], atol=1e-8
    )
    assert (distances.argmin(axis=1) + 1 == result.zone).mean() >= 0.98
    equal_size_bins = np.array_split(
        courses.values[np.argsort(result.mean_temp.values)], 5
    )
    assert (result.distance**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in equal_size_bins
    ) + 1e-6


def test_approx_similar_cities_has_high_recall(spark, data_dir, courses):
    result = (
        queries.approx_similar_cities(spark, data_dir)
        .toPandas()
        .sort_values(["city", "rank"])
    )
    assert list(result["rank"]) == [1, 2, 3, 4, 5] * len(courses)
    distances = np.linalg.norm(courses.values[:, None] - courses.values, axis=2)
    city_idx = courses.index.get_indexer(result.city)
    neighbor_idx = courses.index.get_indexer(result.similar_city)
    np.testing.assert_allclose(result.distance, distances[city_idx, neighbor_idx])
    assert (city_idx != neighbor_idx).all() and (
        np.diff(result.distance.values.reshape(-1, 5)) >= 0
    ).all()
    assert (result.distance <= np.sort(distances)[city_idx, 5] + 1e-9).mean() >= 0.98


def test_seasonal_trends_match_least_squares_fit(spark, data_dir, days):
    def build_design_matrix(dates: pd.Series) -> np.ndarray:
        t = (dates - pd.Timestamp("2024-01-01")).dt.days.to_numpy() / 365.25
        return np.column_stack(
            [np.ones_like(t), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
        )

    expected = []
    for city, city_pdf in days.dropna(subset="mid").groupby("city"):
        if len(city_pdf) >= 300:
            coefs, (rss,), *_ = np.linalg.lstsq(
                build_design_matrix(city_pdf.date), city_pdf.mid
            )
            (forecast,) = (
                build_design_matrix(pd.Series([pd.Timestamp("2025-01-15")])) @ coefs
            )
            expected.append(
                (
                    city,
                    len(city_pdf),
                    *coefs[:2],
                    np.hypot(*coefs[2:]),
                    np.sqrt(rss / len(city_pdf)),
                    forecast,
                )
            )
    assert_rows_close(
        to_sorted_tuples(queries.seasonal_trend_model(spark, data_dir)),
        expected,
        tolerance=1e-7,
    )


def test_adjusted_comfort_matches_full_least_squares_fit(spark, data_dir, days):
    comfort_groups = (
        days.dropna(subset="temp_low")
        .assign(good=days.comfort == "舒适")
        .groupby(["city", "month"])
        .good
    )
    city_months = comfort_groups.mean()[comfort_groups.size() >= 10].reset_index()
    city_dummies = pd.get_dummies(city_months.city, dtype=float)
    month_dummies = pd.get_dummies(city_months.month, dtype=float)
    design_matrix = np.hstack([city_dummies, month_dummies])
    coefs = np.linalg.lstsq(
        design_matrix.T @ design_matrix, design_matrix.T @ city_months.good
    )[0]
    adjusted_shares = (
        coefs[: city_dummies.shape[1]] + coefs[city_dummies.shape[1] :].mean()
    )
    shares = city_months.groupby("city").good
    expected = list(
        zip(city_dummies.columns, shares.size(), shares.mean(), adjusted_shares)
    )
    assert_rows_close(
        to_sorted_tuples(queries.coverage_adjusted_comfort(spark, data_dir)),
        expected,
        tolerance=1e-9,
    )


def test_comfort_is_adjusted_only_over_connected_months(spark):
    daily_df = spark.sql(
        """SELECT city, make_date(2024, month, day) AS date, 20D AS temp_low, if(day <= good, '舒适', '较冷') AS comfort
           FROM VALUES ('a', 1, 2), ('a', 2, 6), ('b', 2, 10), ('c', 7, 1), ('c', 8, 4) AS cells(city, month, good)
           LATERAL VIEW explode(sequence(1, 10)) AS day"""
    )
    expected = [("a", 2, 0.4, 0.4), ("b", 1, 1.0, 0.8), ("c", 2, 0.25, 0.25)]
    assert_rows_close(to_sorted_tuples(effects.adjust_for_coverage(daily_df)), expected)


def test_temperature_patterns_match_leading_eigenvectors(spark, data_dir, days):
    daily_pdf = days.merge(
        run_sql(data_dir, load_definition("city_province_lookup")).to_pandas()
    ).dropna(subset="mid")
    daily_pdf["anomaly"] = daily_pdf.mid - daily_pdf.groupby(
        ["city", "month"]
    ).mid.transform("mean")
    anomalies = daily_pdf.pivot_table("anomaly", "date", "province").fillna(0)
    _, singular_values, components = np.linalg.svd(
        anomalies - anomalies.mean(), full_matrices=False
    )
    expected = [
        (
            index + 1,
            province,
            loading * np.sign(max(components[index], key=abs)),
            singular_values[index] ** 2 / sum(singular_values**2),
        )
        for index in range(3)
        for province, loading in zip(anomalies.columns, components[index])
    ]
    assert_rows_close(
        to_sorted_tuples(queries.regional_temperature_patterns(spark, data_dir)),
        expected,
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.next_day_low_forecast, "temp_low"), (queries.aqi_forecast, "aqi")],
)
def test_forecasts_beat_persistence_baseline(
    spark, data_dir, days, tmp_path, query, column
):
    result = index_by_city_date(query(spark, data_dir, str(tmp_path)))
    holdout = index_by_city_date(
        with_lagged_value(days, column, 1).query("date >= '2024-09-01'")
    )
    assert result.index.equals(holdout.index)
    np.testing.assert_array_equal(
        result[["actual", "baseline"]], holdout[[column, "earlier"]]
    )
    model_mae, baseline_mae = (
        (result[name] - result.actual).abs().mean(skipna=False)
        for name in ("predicted", "baseline")
    )
    assert model_mae <= 0.97 * baseline_mae
    (report_path,) = tmp_path.glob("*/errors/*")
    assert_rows_close(
        to_sorted_tuples(spark.read.parquet(str(report_path))),
        [("mean absolute error", len(holdout), model_mae, baseline_mae)],
    )


def test_comfort_outlook_beats_base_rate(spark, data_dir, days):
    result = index_by_city_date(queries.comfort_outlook(spark, data_dir))
    examples = with_lagged_value(days, "temp_low", 7).eval("good = comfort == '舒适'")
    holdout = index_by_city_date(examples.query("date >= '2024-09-01'"))
    assert result.index.equals(holdout.index) and (result.actual == holdout.good).all()
    np.testing.assert_allclose(
        result.baseline, examples.query("date < '2024-09-01'").good.mean()
    )
    assert result.probability.between(0, 1).all()
    assert ((result.probability - result.actual) ** 2).mean() <= 0.85 * (
        (result.baseline - result.actual) ** 2
    ).mean()


def test_imputation_beats_monthly_mean(spark, data_dir, days):
    masked_pdf = days.assign(visible=days.aqi.mask(days.date.dt.day.isin([5, 15, 25])))
    masked_pdf["usual"] = (
        masked_pdf.groupby(["city", "month"])
        .visible.transform("mean")
        .fillna(masked_pdf.visible.mean())
    )
    missing_pdf = index_by_city_date(masked_pdf[masked_pdf.visible.isna()])
    result = index_by_city_date(queries.aqi_imputation(spark, data_dir))
    assert result.index.equals(missing_pdf.index) and (result.estimate >= 0).all()
    np.testing.assert_allclose(
        result[["actual", "baseline"]], missing_pdf[["aqi", "usual"]]
    )
    assert (result.estimate - result.actual).abs().mean() <= 0.9 * (
        result.baseline - result.actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "changed", "unaffected"),
    [
        (forecasts.forecast_lows, "date >= '2024-09-01'", "date = '2024-09-01'"),
        (forecasts.forecast_air_quality, "date >= '2024-09-01'", "date = '2024-09-01'"),
        (forecasts.comfort_outlook, "date >= '2024-09-01'", "date <= '2024-09-07'"),
        (forecasts.impute_air_quality, "day(date) IN (5, 15, 25)", "true"),
    ],
)
def test_predictions_are_independent_of_holdout_values_and_partitioning(
    awkward_days, model, changed, unaffected
):
    columns = (
        ["aqi"]
        if model is forecasts.impute_air_quality
        else ["aqi", "temp_high", "temp_low", "wind_force"]
    )
    perturbed_df = awkward_days.withColumns(
        {name: expr(f"if({changed}, {name} + 9, {name})") for name in columns}
    )
    original_predictions, perturbed_predictions = (
        model(df).drop("actual") for df in (awkward_days, perturbed_df.repartition(5))
    )
    assert np.isfinite(
        [row[-1] for row in to_sorted_tuples(original_predictions)]
    ).all()
    expected = to_sorted_tuples(original_predictions.where(unaffected))
    assert (
        expected
        and to_sorted_tuples(perturbed_predictions.where(unaffected)) == expected
    )


def test_injected_outlier_scores_high_and_is_reported_as_main_cause(spark, sample):
    daily_df = latest_city_day(spark, sample)
    is_outlier = expr("city = '澜栖市' AND date = '2024-07-10'")
    scores_df = unusual.score_days(
        daily_df.withColumn(
            "temp_low", when(is_outlier, 0.0).otherwise(col("temp_low"))
        )
    )
    result = index_by_city_date(scores_df)
    outlier = result.loc["澜栖市", pd.Timestamp("2024-07-10")]
    assert len(result) == daily_df.count() and (result.score >= 0).all()
    assert outlier.main_cause == "low" and outlier.score > result.score.quantile(0.99)
    assert 2 < result.score.median() < 6 and (result.score > 12).mean() < 0.02


def test_extreme_value_dominates_leading_component_without_error(spark):
    daily_df = spark.range(8).selectExpr(
        "string(id % 2) AS city",
        "date_add('2024-05-01', int(id DIV 2)) AS date",
        "if(id = 0, 1e308, id) AS temp_high",
        "temp_high AS temp_low",
    )
    patterns_df = effects.temperature_patterns(
        daily_df, daily_df.selectExpr("city", "city AS province").distinct(), 1
    )
    assert_rows_close(
        to_sorted_tuples(patterns_df), [(1, "0", 1.0, 1.0), (1, "1", 0.0, 1.0)]
    )


HOLDOUT_CELLS_SQL = """-- Uses: latest_city_day, clean_coordinates
WITH hiding AS (
    SELECT regexp_replace(if(city_raw LIKE '%市', city_raw, city_raw || '市'), '(县|地区)市$', '市') AS city,
           min(sheet_row) % 5 = 0 AS hidden
    FROM clean_coordinates WHERE city_raw != '' AND abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY ALL
), cells AS (
    SELECT city, hidden, strftime(date, '%Y-%m') AS year_month, count_if(comfort = '舒适') / count(temp_low) AS share
    FROM latest_city_day JOIN hiding USING (city) GROUP BY ALL HAVING count(temp_low) >= 10
), months AS (SELECT year_month, avg(share) AS baseline FROM cells WHERE NOT hidden GROUP BY ALL)
SELECT city, year_month, share AS actual, baseline
FROM (FROM hiding, months) LEFT JOIN cells USING (city, hidden, year_month)
WHERE hidden OR share IS NULL
"""


def test_holdout_city_estimates_beat_monthly_mean(spark, data_dir):
    estimates_df = queries.unobserved_city_comfort(spark, data_dir)
    assert_rows_close(
        to_sorted_tuples(estimates_df.drop("estimate")),
        to_sorted_tuples(run_sql(data_dir, inline_dependencies(HOLDOUT_CELLS_SQL))),
    )
    result = estimates_df.toPandas()
    assert result.estimate.between(0, 1).all()
    assert (result.estimate - result.actual).abs().mean() <= 0.85 * (
        result.baseline - result.actual
    ).abs().mean()


def test_estimates_ignore_holdout_shares_and_cover_remote_locations(spark):
    locations_df = spark.range(40).selectExpr(
        "string(id) AS city",
        "100D AS lon",
        "if(id = 0, -80D, id) AS lat",
        "id % 5 = 0 AS hidden",
    )

    def collect_estimates(holdout_share: float) -> list[tuple]:
        shares_df = locations_df.selectExpr(
            "city",
            "'2024-05' AS month",
            f"if(hidden, {holdout_share}D, lat / 40) AS share",
        )
        return to_sorted_tuples(
            unobserved.estimate_shares(shares_df, locations_df).select(
                "city", "estimate"
            )
        )

    estimates = collect_estimates(0)
    assert estimates == collect_estimates(1) and 0 <= estimates[0][1] <= 1
    assert [share for _, share in estimates[1:]] == pytest.approx(
        [int(city) / 40 for city, _ in estimates[1:]], abs=0.03
    )
    empty_df = locations_df.selectExpr("city", "'' AS month", "1D AS share").limit(0)
    assert unobserved.estimate_shares(empty_df, locations_df).isEmpty()
