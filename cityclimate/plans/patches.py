"""Bringing the daily table up to date with appended loads and corrected lookups, at the cost of the change.

A city lies in one partition of the table, so a correction to its province or position concerns only that
one. A *patch* is a version that holds such partitions anew, and for all others just the appended rows.
The lookups are kept with the table, to tell the next time what has changed. So are the tallies of its
months, which lets the monthly table follow a patch without reading the other days.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from cityclimate.cleaning.daily import (
    COUNTERS,
    build_bucketed_daily_rows,
    missing_coordinates,
)
from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.counters import observe_counts
from cityclimate.operators.reshape import union_by_name
from cityclimate.plans import stages
from cityclimate.rollups import monthly
from cityclimate.session import run_concurrently
from cityclimate.storage import buckets
from cityclimate.storage.buckets import BucketedObservations
from cityclimate.storage.layout import (
    PARTITION_COLUMN,
    CityLayout,
    read_partitions,
    get_replaced_partitions,
    write_by_city,
)
from cityclimate.storage.warehouse import Warehouse

# Each patch may add a file to every partition. After this many the table is written whole again.
MAX_PATCHES = 16

_STORED_LOOKUPS = "lookups/coordinates", "lookups/provinces"
_SOURCES = buckets.OUTPUT, *_STORED_LOOKUPS
_PARTIAL_AGGS_TABLE = "monthly_tallies"


def _lookup_snapshot(lookups: Lookups) -> DataFrame:
    """All that later stages take from the lookups: each folder's positions, the first of them, and the provinces."""
    sheet = with_city(lookups.coordinates)
    firsts = (min_by(axis, "sheet_row").alias(axis) for axis in ("lon", "lat"))
    return union_by_name(
        [
            sheet.groupBy("city", "city_raw", "lon", "lat").agg(
                F.count("*").alias("listings")
            ),
            sheet.groupBy("city", "city_raw").agg(*firsts),
            lookups.provinces.filter("province IS NOT NULL"),
        ]
    )


def find_changed_cities(before: Lookups, after: Lookups) -> DataFrame:
    """Each ``city`` that the lookups now place otherwise, once per difference. Renumbered lines change nothing."""
    both = (
        _lookup_snapshot(before)
        .unionByName(_lookup_snapshot(after))
        .filter("city IS NOT NULL")
    )
    return both.groupBy(*both.columns).count().filter("count = 1").select("city")


@dataclass(frozen=True)
class Patch:
    """The ``partitions`` to write anew, and which versions of the observations the table ``has`` and ``lacks``."""

    partitions: list[int]
    has: list[str]
    lacks: list[str]


def plan_patch(
    warehouse: Warehouse, lookups: Lookups, settings: Settings = DEFAULTS
) -> Patch | None:
    """What the daily table needs, told without reading an observation; None if it is to be written whole.

    That is so if it was built in another way, under other settings or in another layout. It also is after
    ``MAX_PATCHES``, or once half of the partitions have been replaced, whose old files still take up room.
    """
    version = warehouse.finished_version("daily")
    loads = warehouse.lineage(buckets.OUTPUT)
    built_from = warehouse.receipt("daily", version) if version else {}
    if (
        not built_from.keys() >= set(_SOURCES)
        or built_from[buckets.OUTPUT] not in loads
    ):
        return None
    if stages.read_run_settings(
        warehouse, built_from["run"]
    ) != settings or not stages.has_quality_metrics(warehouse):
        return None
    if len(versions := warehouse.lineage("daily")) > MAX_PATCHES:
        return None
    spark = warehouse.spark
    before = Lookups(
        *(
            spark.read.parquet(warehouse.location(name, built_from[name]))
            for name in _STORED_LOOKUPS
        )
    )
    layout = CityLayout.read(spark, warehouse.location("daily"))
    partitions = layout.partitions_holding(find_changed_cities(before, lookups))
    replaced = len(partitions) + sum(
        len(warehouse.replaced_by("daily", patch)) for patch in versions
    )
    if 2 * replaced > layout.buckets + len(layout.hot):
        return None
    counted = loads.index(built_from[buckets.OUTPUT]) + 1
    return Patch(partitions, loads[:counted], loads[counted:])


def _store_lookups(warehouse: Warehouse, lookups: Lookups) -> Lookups:
    tables = zip(_STORED_LOOKUPS, (lookups.coordinates, lookups.provinces))
    return Lookups(
        *run_concurrently(
            warehouse.spark,
            *(partial(warehouse.write_table, *table) for table in tables),
        )
    )


def _apply_patch(
    warehouse: Warehouse, patch: Patch, lookups: Lookups, settings: Settings
) -> None:
    due = (
        [BucketedObservations.load(warehouse, patch.has).within(patch.partitions)]
        if patch.partitions
        else []
    )
    if patch.lacks:
        due.append(BucketedObservations.load(warehouse, patch.lacks))
        stages.validate_if_strict(due[-1].rows, settings)
    # The findings of the whole table follow from the earlier ones, less what goes and plus what comes.
    gone = read_partitions(warehouse, "daily", patch.partitions)
    lost = gone.selectExpr(
        *(f"count_if({sql}) AS {name}" for name, sql in COUNTERS.items())
    ).first()
    earlier = stages.read_counters(warehouse).first()

    kept = _store_lookups(warehouse, lookups)
    stages.begin_run(warehouse, settings)
    rows, gained = observe_counts(
        union_by_name(
            [build_bucketed_daily_rows(part, kept, settings) for part in due]
        ),
        **COUNTERS,
    )
    path = write_by_city(
        warehouse,
        "daily",
        rows,
        due[0].layout,
        ["run", "daily", *_SOURCES],
        patch.partitions,
    )
    changes = [
        warehouse.read_table("missing_coordinates"),
        missing_coordinates(gone).selectExpr("city", "-missing_rows AS missing_rows"),
        missing_coordinates(warehouse.read_folders("daily", [path])),
    ]
    unplaced = (
        union_by_name(changes)
        .groupBy("city")
        .agg(F.sum("missing_rows").alias("missing_rows"))
    )
    counts = {
        name: earlier[name] - lost[name] + count for name, count in gained.get.items()
    }
    stages.store_quality_metrics(warehouse, counts, unplaced.filter("missing_rows > 0"))


def update_daily(
    warehouse: Warehouse, lookups: Lookups, settings: Settings = DEFAULTS
) -> Patch | None:
    """Make ``daily`` and its findings those of all kept observations under these lookups and settings.

    Returns the patch that did it, or None if the table was written whole. A table that is up to date is
    left alone. An interrupted update leaves the earlier table readable, and is finished by repeating it.
    """
    stages.require_completed_load(warehouse)
    patch = plan_patch(warehouse, lookups, settings)
    if patch and (patch.partitions or patch.lacks):
        _apply_patch(warehouse, patch, lookups, settings)
    if patch and warehouse.is_current("daily"):
        return patch
    observations = BucketedObservations.load(warehouse)
    stages.validate_if_strict(observations.rows, settings)
    stages.store_full_daily(
        warehouse, observations, _store_lookups(warehouse, lookups), settings, *_SOURCES
    )
    return None


def _refresh_partial_aggs(warehouse: Warehouse) -> DataFrame:
    """The tallies of the daily table. If the kept ones lack only its last patch, just that is read."""
    version = warehouse.finished_version(_PARTIAL_AGGS_TABLE)
    counted = version and warehouse.receipt(_PARTIAL_AGGS_TABLE, version)["daily"]
    if [counted] != warehouse.lineage("daily")[-2:-1]:
        return monthly.preaggregate_daily(warehouse.read_table("daily"))
    path = warehouse.location("daily")
    earlier = warehouse.read_table(_PARTIAL_AGGS_TABLE)
    placed = CityLayout.read(warehouse.spark, path).place(earlier, lit(0))
    standing = placed.filter(
        ~col(PARTITION_COLUMN).isin(get_replaced_partitions(warehouse, "daily"))
    ).select(*earlier.columns)
    return standing.unionByName(
        monthly.preaggregate_daily(warehouse.read_folders("daily", [path]))
    )


def update_monthly(warehouse: Warehouse) -> None:
    """Store ``monthly`` for the daily table that ``update_daily`` has left, and keep its tallies."""
    stages.require_daily(warehouse)
    if not warehouse.is_current(_PARTIAL_AGGS_TABLE):
        warehouse.write_table(
            _PARTIAL_AGGS_TABLE,
            monthly.merge_partial_aggs(_refresh_partial_aggs(warehouse)),
            ["daily"],
        )
    warehouse.write_table(
        "monthly",
        monthly.monthly_table(warehouse.read_table(_PARTIAL_AGGS_TABLE)),
        ["daily"],
    )
