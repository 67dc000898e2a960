"""Combine DataFrames with different schemas without joining them."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import first


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_columns(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Combine single-row DataFrames into one wide row, or into one wide row per key if ``keys`` are given."""
    union_df = union_by_name(dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in value_cols)
    )
