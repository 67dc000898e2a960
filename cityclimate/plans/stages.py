"""Batch pipeline stages. Each reads stored outputs and replaces its own, so it can run independently.

::

    observations -> daily -> monthly -+-> yearly ---+
                                      +-> province -+-> statistics
                                      +-> points

A stage raises ``MissingInput`` if its input is missing or partially written.

Any stage that reads observations begins a new *run* by storing its settings as the ``run`` output. Every
output's lineage includes that record, so outputs of an earlier run are never treated as current.
"""

import dataclasses
import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cityclimate.cleaning import quality
from cityclimate.cleaning.daily import (
    COUNTERS,
    build_bucketed_daily_rows,
    missing_coordinates,
)
from cityclimate.cleaning.lookups import Lookups
from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import MissingInput
from cityclimate.operators.counters import observe_counts
from cityclimate.reports import maps, points, statistics
from cityclimate.reports.nesting import write_slot_document
from cityclimate.rollups import monthly, provinces, yearly
from cityclimate.storage import buckets, files
from cityclimate.storage.buckets import BucketedObservations
from cityclimate.storage.layout import write_by_city
from cityclimate.storage.scratch import get_application_folder
from cityclimate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def begin_run(warehouse: Warehouse, settings: Settings) -> None:
    """Store the settings and scratch location of a new run."""

    def write_run_metadata(path: str) -> None:
        files.write_marker(
            warehouse.spark,
            f"{path}/settings.json",
            json.dumps(dataclasses.asdict(settings)),
        )
        files.write_marker(
            warehouse.spark,
            f"{path}/scratch.txt",
            get_application_folder(warehouse.spark),
        )

    warehouse.publish("run", write_run_metadata)


def list_scratch_folders(warehouse: Warehouse) -> list[str]:
    """List the stored runs' scratch folders that still exist, oldest first."""
    spark = warehouse.spark
    runs_dir = warehouse.folder("run")
    recorded_folders = (
        files.read_marker(spark, f"{runs_dir}/{version}/scratch.txt")
        for version in warehouse.versions("run")
    )
    return [
        folder for folder in recorded_folders if folder and files.exists(spark, folder)
    ]


def read_run_settings(warehouse: Warehouse, version: str | None = None) -> Settings:
    """Read the settings a run was started with. Defaults to the latest run."""
    return Settings(
        **files.read_json(
            warehouse.spark, f"{warehouse.location('run', version)}/settings.json"
        )
    )


def validate_if_strict(raw: DataFrame, settings: Settings) -> None:
    """In strict mode, raise ``InvalidInput`` if any observation violates a data quality rule."""
    if settings.strict:
        quality.require_no_violations(quality.find_violations(raw))


def store_full_daily(
    warehouse: Warehouse,
    observations: BucketedObservations,
    lookups: Lookups,
    settings: Settings,
    *sources: str,
) -> None:
    """Begin a run and store the full daily table. ``sources`` names the upstream outputs it is built from."""
    begin_run(warehouse, settings)
    rows, metrics = observe_counts(
        build_bucketed_daily_rows(observations, lookups, settings), **COUNTERS
    )
    write_by_city(warehouse, "daily", rows, observations.layout, ["run", *sources])
    counts = metrics.get
    daily = warehouse.read_table("daily")
    store_quality_metrics(
        warehouse,
        counts,
        missing_coordinates(daily if counts["without_coordinates"] else daily.limit(0)),
    )


def store_quality_metrics(
    warehouse: Warehouse, counts: dict[str, int], missing_coordinates: DataFrame
) -> None:
    """Store the ``daily_counters`` and the cities with ``missing_coordinates`` for the latest daily table."""

    def write_counts(path: str) -> None:
        files.write_marker(
            warehouse.spark, f"{path}/part-00000.json", json.dumps(counts)
        )

    warehouse.publish("daily_counters", write_counts, ["daily"])
    warehouse.write_table("missing_coordinates", missing_coordinates, ["daily"])
    if counts["without_coordinates"]:
        logger.warning(
            "Some cities have no coordinates; see %s",
            warehouse.location("missing_coordinates"),
        )


def has_quality_metrics(warehouse: Warehouse) -> bool:
    """Return whether ``store_quality_metrics`` has completed for the latest daily table."""
    version = warehouse.finished_version("missing_coordinates")
    source_versions = version and warehouse.receipt("missing_coordinates", version)
    return source_versions == {"daily": warehouse.finished_version("daily")}


def require_completed_load(warehouse: Warehouse) -> None:
    """Raise ``MissingInput`` unless bucketed observations exist and their latest load has completed."""
    if not warehouse.is_current(buckets.OUTPUT):
        raise MissingInput(
            f"the last load is absent or unfinished at {warehouse.folder(buckets.OUTPUT)}"
        )


def store_daily(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULTS,
) -> None:
    """Store ``daily``, bucketed by city, with its ``daily_counters`` and the cities with ``missing_coordinates``.

    A single shuffle of the observations covers both the bucketing and the join, regardless of lookup size.
    """
    validate_if_strict(raw, settings)
    store_full_daily(warehouse, BucketedObservations.deal(raw), lookups, settings)


def store_daily_from_buckets(
    warehouse: Warehouse, lookups: Lookups, settings: Settings = DEFAULTS
) -> None:
    """Like ``store_daily``, but read the stored bucketed observations, which need no shuffle."""
    require_completed_load(warehouse)
    observations = BucketedObservations.load(warehouse)
    validate_if_strict(observations.rows, settings)
    store_full_daily(warehouse, observations, lookups, settings, buckets.OUTPUT)


def read_counters(warehouse: Warehouse) -> DataFrame:
    """Return a single row of the counters collected while the daily table was written."""
    return warehouse.read_document(
        "daily_counters", ", ".join(f"{name} bigint" for name in COUNTERS)
    )


def require_daily(warehouse: Warehouse) -> None:
    """Raise ``MissingInput`` unless the latest run has finished writing its daily table."""
    if not warehouse.is_current("daily"):
        raise MissingInput(
            f"the last daily table of this run is absent or unfinished at {warehouse.folder('daily')}"
        )


def store_monthly(warehouse: Warehouse) -> None:
    """Store ``monthly`` from the stored daily table."""
    require_daily(warehouse)
    partial_aggs = monthly.preaggregate_daily(warehouse.read_table("daily"))
    warehouse.write_table("monthly", monthly.monthly_table(partial_aggs), ["daily"])


def store_monthly_directly(
    warehouse: Warehouse,
    partial_aggs: DataFrame,
    settings: Settings = DEFAULTS,
    extra_columns: Sequence[Column] = (),
) -> None:
    """Begin a run that skips the daily table, and store the same ``monthly`` table from partial aggregates.

    ``extra_columns``, as in ``monthly.publish``, are written to its files but are not part of its declared schema.
    """
    begin_run(warehouse, settings)
    warehouse.write_table(
        "monthly", monthly.monthly_table(partial_aggs, *extra_columns), ["run"]
    )


def store_yearly(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Store ``yearly`` from the stored monthly table."""
    warehouse.write_table(
        "yearly",
        yearly.yearly_table(warehouse.read_table("monthly"), settings),
        ["monthly"],
    )


def store_provinces(warehouse: Warehouse) -> None:
    """Store ``province`` from the stored monthly table."""
    warehouse.write_table(
        "province",
        provinces.province_table(warehouse.read_table("monthly")),
        ["monthly"],
    )


def store_statistics(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Store the ``statistics`` document from the stored monthly, yearly and province tables."""
    inputs = ["monthly", "yearly", "province"]
    report = statistics.build_report(*map(warehouse.read_table, inputs), settings)
    warehouse.write_document("statistics", report, inputs)


def store_points(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Store the ``points`` document from the stored monthly table."""
    entries = points.point_entries(
        maps.city_points(warehouse.read_table("monthly"), settings)
    )
    write_slot_document(warehouse, "points", entries, ["monthly"])
