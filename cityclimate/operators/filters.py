"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where a computed column is not null, evaluating it once per row.

    Predicate pushdown through a projection inlines the column's expression into the filter,
    which would parse each value twice. ``explode`` blocks that pushdown.
    """
    return df.withColumn(column, explode(array(column))).filter(f"{column} IS NOT NULL")
