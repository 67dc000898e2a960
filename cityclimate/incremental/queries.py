"""Update the incremental tables from an archive, in batches split by arrival time."""

import logging
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.queries import read_observations
from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import NoReadableFilesError
from cityclimate.incremental.backfill import LookupBackfill, apply_lookup_changes
from cityclimate.incremental.deliveries import (
    DeliveryStore,
    summarize_files,
    get_latest_deliveries,
)
from cityclimate.incremental.monthly import IncrementalMonthlyTable
from cityclimate.incremental.nightly import (
    read_monthly_with_row_counts,
    update_dashboard,
)
from cityclimate.incremental.restatements import write_restatements
from cityclimate.operators.reshape import union_by_name
from cityclimate.plans import retention, stages
from cityclimate.plans.patches import update_daily, update_monthly
from cityclimate.reports import dashboard
from cityclimate.rollups.monthly import KEYS, monthly_table, preaggregate_observations
from cityclimate.schemas import DAILY, MEASURES, MONTHLY
from cityclimate.sources.archive import read_table, table_path
from cityclimate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def split_by_cutoffs(
    df: DataFrame, cutoffs: Sequence[str], timestamp_col: str = "received_at"
) -> Iterator[DataFrame]:
    """Split ``df`` at the cutoffs into ``[start, end)`` ranges of ``timestamp_col``, with unbounded outer ranges."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        filtered = (
            df
            if start is None
            else df.filter(col(timestamp_col) >= lit(start).cast("timestamp_ntz"))
        )
        yield (
            filtered
            if end is None
            else filtered.filter(col(timestamp_col) < lit(end).cast("timestamp_ntz"))
        )


def monthly_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-07-01", "2024-10-01", "2025-01-01"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the stored monthly table incrementally, upserting only the city-months in each load."""
    lookups = Lookups.from_archive(spark, data_dir).materialized()
    table = IncrementalMonthlyTable(
        spark, Warehouse(spark, output_dir).folder("monthly_ledger"), lookups, settings
    )
    for load_id, load_df in enumerate(
        split_by_cutoffs(read_observations(spark, data_dir), cutoffs), start=1
    ):
        table.add_load(load_id, load_df)
    return table.read()


def resent_file_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-07-01",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the deliveries into the stored raw table and return a summary of each file in it."""
    store = DeliveryStore(spark, Warehouse(spark, output_dir).folder("deliveries"))
    for load_df in split_by_cutoffs(read_observations(spark, data_dir), cutoffs):
        store.merge(load_df)
    return summarize_files(store.read(), settings)


def lookup_change_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2025-05-01",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly table, then apply each round of lookup corrections, backfilling only the affected cities."""
    backfill = LookupBackfill(
        spark, Warehouse(spark, output_dir).folder("lookup_backfill"), settings
    )
    backfill.start(
        read_observations(spark, data_dir), Lookups.from_archive(spark, data_dir)
    )
    code_batches, coord_batches = (
        split_by_cutoffs(read_table(spark, data_dir, name), cutoffs, "changed_at")
        for name in ("city_code_changes", "city_coord_changes")
    )
    for round_id, changes in enumerate(zip(code_batches, coord_batches), start=1):
        backfill.correct(
            round_id, *changes, read_table(spark, data_dir, "province_codes")
        )
    return backfill.table.read()


def monthly_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: str = "2024-12-01",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the city-months added, changed or removed by new, late or redelivered files since ``published_at``."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_observations(spark, data_dir)
    lookups = Lookups.from_archive(spark, data_dir).materialized()
    snapshots = {
        "monthly_as_published": next(split_by_cutoffs(raw, [published_at])),
        "monthly_as_of_now": raw,
    }
    for name, df in snapshots.items():
        warehouse.write_table(
            name,
            monthly_table(
                preaggregate_observations(get_latest_deliveries(df), lookups, settings)
            ),
        )
    return write_restatements(warehouse, *map(warehouse.location, snapshots))


def _run_nightly_updates(
    warehouse: Warehouse,
    data_dir: str,
    cutoffs: Sequence[str],
    settings: Settings,
    changes: str | None = None,
) -> Iterator[int]:
    """Update the dashboard at each cutoff and then with no cutoff, yielding the number of each published run."""
    spark = warehouse.spark
    weather_path = table_path(data_dir, "weather_files")
    regions = read_table(spark, data_dir, "map_regions")
    lookups = Lookups.from_files(read_table(spark, data_dir, "lookup_files"))
    for run_id, cutoff in enumerate([*sorted(cutoffs), None], start=1):
        try:
            update_dashboard(
                warehouse,
                weather_path,
                lookups,
                regions,
                cutoff,
                settings,
                changes=changes,
            )
        except NoReadableFilesError as error:
            logger.error("Run %d published nothing: %s", run_id, error)
        else:
            yield run_id


def nightly_dashboard_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-12-01",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the dashboard at each cutoff and then with all files; return its entries after each ``run``.

    A run with no readable files logs an error and produces no rows.
    """
    warehouse = Warehouse(spark, output_dir)
    snapshots = [
        spark.createDataFrame([], f"run int, {dashboard.ENTRY_SCHEMA}").limit(0)
    ]
    for run_id in _run_nightly_updates(warehouse, data_dir, cutoffs, settings):
        snapshots.append(
            dashboard.payload_entries(warehouse).withColumn("run", lit(run_id))
        )
    return union_by_name(snapshots)


def nightly_corrected_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-12-01", "2025-05-01"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the dashboard, applying file rewrites and withdrawals; return the monthly table after each ``run``.

    ``row_count`` is the number of daily rows aggregated into a city-month. A run with no readable files
    logs an error and produces no rows.
    """
    warehouse = Warehouse(spark, output_dir)
    changes_path = table_path(data_dir, "weather_file_changes")
    snapshots = [
        spark.createDataFrame([], f"run int, row_count bigint, {MONTHLY.ddl}").limit(0)
    ]
    for run_id in _run_nightly_updates(
        warehouse, data_dir, cutoffs, settings, changes_path
    ):
        snapshots.append(
            read_monthly_with_row_counts(warehouse).withColumn("run", lit(run_id))
        )
    return union_by_name(snapshots).select("run", *KEYS, "row_count", *MEASURES)


def output_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-12-01",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the nightly updates and return an inventory of all stored outputs with their retention status."""
    warehouse = Warehouse(spark, output_dir)
    for run_id in _run_nightly_updates(warehouse, data_dir, cutoffs, settings):
        logger.info("Run %d is published", run_id)
    return retention.build_inventory(warehouse)
