"""Diff two versions of the monthly table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cityclimate.rollups.monthly import KEYS
from cityclimate.schemas import MEASURES, MONTHLY
from cityclimate.storage import files
from cityclimate.storage.warehouse import Warehouse


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` city-months, listing the modified columns for changed rows.

    IDs are not compared, since one new row shifts all subsequent IDs. Measures use null-safe equality.
    """
    before, after = (
        df.select(*KEYS, struct(*MEASURES).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in MEASURES
    )
    diff_df = before.join(after, KEYS, "full").selectExpr(
        *KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"if(change = 'changed', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
        "old.comfort_days AS old_comfort_days",
        "new.comfort_days AS new_comfort_days",
    )
    return diff_df.filter("NOT changed_columns <=> ''")


def write_restatements(warehouse: Warehouse, old_path: str, new_path: str) -> DataFrame:
    """Compare any two stored monthly tables and write the diff to the ``restatements`` table."""
    for path in (old_path, new_path):
        files.require_path(warehouse.spark, path, "monthly table")
    versions = (
        files.read_parquet(warehouse.spark, MONTHLY.ddl, [path])
        for path in (old_path, new_path)
    )
    return warehouse.write_table("restatements", differences(*versions))
