"""Linear regression pooled across all cities, and error metric reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from cityclimate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A small L2 penalty keeps the system solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4

# Weights are rounded to this many decimals to hide floating-point noise from the summation order across tasks.
_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], target: Column
    ) -> "LinearModel":
        """Fit by least squares on rows with a non-null target. If there are none, the model predicts 0.

        A single aggregation computes the sums of products, which are all that the normal equations need.
        """
        labelled_df = train_df.select(*feature_cols, target.alias("target")).filter(
            "target IS NOT NULL"
        )
        return cls.solve(
            feature_cols,
            labelled_df.select(array(*cls.sums(feature_cols, "target"))).first()[0],
        )

    @staticmethod
    def sums(feature_cols: Sequence[str], target_col: str) -> list[Column]:
        """Return aggregate expressions for the sums of pairwise products over rows with a non-null ``target_col``."""
        pairs = combinations_with_replacement(["1D", *feature_cols, target_col], 2)
        return [
            expr(f"sum(if({target_col} IS NULL, NULL, {left} * {right}))")
            for left, right in pairs
        ]

    @classmethod
    def solve(
        cls, feature_cols: Sequence[str], sums: Sequence[float | None]
    ) -> "LinearModel":
        """Solve the normal equations from precomputed ``sums``, giving the same model as ``fit``."""
        if sums[0] is None:
            return cls(0.0, {})
        num_terms = len(feature_cols) + 2
        moments = np.zeros((num_terms, num_terms))
        upper_idx = np.triu_indices(num_terms)
        moments[upper_idx] = moments.T[upper_idx] = np.array(sums) / sums[0]
        solution = np.linalg.solve(
            moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(num_terms - 1), moments[:-1, -1]
        )
        intercept, *weights = solution.round(_DECIMALS).tolist()
        return cls(intercept, dict(zip(feature_cols, weights)))

    def predict(self) -> Column:
        """Return the prediction as a column expression."""
        terms = (f" + {weight}D * {name}" for name, weight in self.weights.items())
        return expr(f"{self.intercept}D" + "".join(terms))


def compute_error_metrics(
    results_df: DataFrame, prediction_col: str, squared: bool = False
) -> DataFrame:
    """Return one row with the MAE (or MSE if ``squared``) of the model and of ``baseline``, against ``actual``."""
    loss = "pow({} - actual, 2)" if squared else "abs({} - actual)"
    return results_df.selectExpr(
        f"'mean {'squared' if squared else 'absolute'} error' AS metric",
        "count(actual) AS cases",
        f"avg({loss.format(prediction_col)}) AS model_error",
        f"avg({loss.format('baseline')}) AS baseline_error",
    )


def store_results(
    warehouse: Warehouse,
    name: str,
    results_df: DataFrame,
    prediction_col: str,
    squared: bool = False,
) -> DataFrame:
    """Write ``<name>/results`` and ``<name>/errors``, log the error metrics and return the stored results."""
    stored_df = warehouse.write_table(f"{name}/results", results_df)
    metrics = warehouse.write_table(
        f"{name}/errors", compute_error_metrics(stored_df, prediction_col, squared)
    ).first()
    logger.info("%s, %s over %d cases: model %s, baseline %s", name, *metrics)
    return stored_df
