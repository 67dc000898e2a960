"""Update the dashboard from new, rewritten and withdrawn station files without rereading unchanged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit, monotonically_increasing_id

from cityclimate.cleaning.lookups import Lookups
from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import InvalidInput
from cityclimate.operators.counters import materialize_with_counts
from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import join_lookup
from cityclimate.plans import refresh, stages
from cityclimate.reports import dashboard
from cityclimate.rollups import monthly
from cityclimate.schemas import MONTHLY
from cityclimate.sources import weather_files
from cityclimate.sources.lookup_files import read_lookup_files
from cityclimate.sources.stations import station_files
from cityclimate.storage.scratch import materialize
from cityclimate.storage.upserts import UpsertTable
from cityclimate.storage.warehouse import Warehouse

_FOLDER_MONTH_KEYS = ["city_raw", "year_month"]

# Sentinel ``year_month`` value for file metadata entries.
_FILE_ENTRIES = "files"


class FileAggregateStore:
    """The rollups' partial aggregates for all ingested files, stored in two tables partitioned by month.

    ``table`` holds a metadata entry and monthly aggregates for each file. They are committed atomically, so
    a file is either both tracked and aggregated, or neither. ``folders`` merges the aggregates by folder and
    month. A min or max cannot be retracted, so each ingestion recomputes the affected folder-months from
    their per-file aggregates. It reads no other months and writes no other folders.

    The aggregates contain no lookup data, so the lookups may change between runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        agg_schema = f"city_raw string, year_month string, {monthly.AGG_BUFFER_DDL}"
        entry_schema = "file_path string, version string, status string, months array<string>, earlier_months array<string>"
        self.table = UpsertTable(
            spark,
            f"{root}/files",
            f"{entry_schema}, {agg_schema}",
            [*_FOLDER_MONTH_KEYS, "file_path"],
            "year_month",
            still_needed=lambda df: df.filter("NOT status <=> 'withdrawn'"),
            split_by="city_raw",
        )
        self.folders = UpsertTable(
            spark,
            f"{root}/folders",
            f"id string, {agg_schema}",
            _FOLDER_MONTH_KEYS,
            "year_month",
            split_by="city_raw",
        )
        self.settings = settings

    def take_in(
        self,
        weather: str,
        cutoff: str | None = None,
        rewritten: bool = False,
        withdrawn: bool = False,
        changes: str | None = None,
    ) -> None:
        """Ingest new files from a directory tree or table, limited to those modified before ``cutoff`` if given.

        With ``rewritten``, a new version of a tracked file is also ingested and fully replaces the old one,
        even if it fails to load. With ``withdrawn``, tracked files missing from the source are removed from
        the aggregates. Passing a ``changes`` table implies both; see ``StationTable``.
        """
        progress = self.table.progress()
        bounds = [self.settings.comfort_low, self.settings.comfort_high]
        if progress.get("comfort", bounds) != bounds:
            raise InvalidInput(
                f"the files at {self.table.root} were counted under other comfort bounds"
            )
        self._merge_touched_folders()

        source = station_files(self.table.spark, weather, changes)
        tracked_files = self.statuses().selectExpr(
            "file_path", "version AS known", "months AS earlier_months"
        )
        source_files = source.versions(cutoff).withColumn("is_there", lit(True))
        joined = source_files.join(
            tracked_files, "file_path", "full" if withdrawn or changes else "left"
        )
        needs_ingest = (
            "NOT version <=> known" if rewritten or changes else "known IS NULL"
        )
        pending = joined.filter(
            f"is_there IS NULL OR version IS NOT NULL AND {needs_ingest}"
        )
        pending, counts = materialize_with_counts(
            pending.selectExpr("*", weather_files.CITY_FOLDER_EXPR), files="true"
        )
        if counts["files"]:
            batch_id = progress.get("intake", 0) + 1
            updates = self._counted(pending, source.fetch(pending.filter("is_there")))
            retracted = pending.selectExpr(
                "city_raw", "explode(earlier_months) AS year_month", "file_path"
            )
            self.table.apply(
                updates,
                f"intake-{batch_id}",
                retracted,
                {"comfort": bounds, "intake": batch_id},
            )
            self._merge_touched_folders()

    def statuses(self) -> DataFrame:
        """Return ``file_path``, ``version``, ``status`` and ``months`` for ingested files, excluding withdrawn ones."""
        entries = self.table.read_partitions(
            [_FILE_ENTRIES], lambda df: df.repartition("file_path")
        )
        return entries.filter("status != 'withdrawn'").select(
            "file_path", "version", "status", "months"
        )

    def located(self, lookups: Lookups) -> DataFrame:
        """Return partial aggregates per city-month. Files are ordered by path, regardless of arrival time."""
        # A single shuffle by folder serves both to select the latest aggregates and to join large lookups.
        repartition_fn = (
            None if lookups.are_small() else lambda df: df.repartition("city_raw")
        )
        return monthly.locate_by_folder(
            self.folders.read(prepare=repartition_fn),
            self.folders.stored_keys(),
            lookups,
        )

    def _counted(self, pending: DataFrame, fetched: DataFrame) -> DataFrame:
        """Build metadata entries for all pending files and partial aggregates for those that load successfully."""

        def preaggregate(raw: DataFrame, *keys: str) -> DataFrame:
            with_dummy_id = raw.withColumn("row_id", lit(0))
            return monthly.preaggregate_folders(
                with_dummy_id, self.settings, *keys, keep_undated=True
            ).drop("id")

        if self.settings.strict:
            raw = weather_files.extract_raw_rows(
                weather_files.inspect_and_materialize(fetched).files
            )
            stages.validate_if_strict(
                raw.withColumn("row_id", monotonically_increasing_id()), self.settings
            )
        file_aggs = weather_files.inspect_and_aggregate(fetched, preaggregate)
        metadata_cols = ["city_raw", "version", "earlier_months"]
        metadata = union_by_name(
            [
                pending.select("file_path", *metadata_cols),
                file_aggs.select("file_path", "status", "year_month"),
            ]
        )
        entries = metadata.groupBy("file_path").agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in [*metadata_cols, "status"]
            ),
            expr("nullif(collect_list(year_month), array()) AS months"),
        )
        entries = entries.fillna("withdrawn", "status").withColumn(
            "year_month", lit(_FILE_ENTRIES)
        )
        return union_by_name(
            [entries, file_aggs.filter("year_month IS NOT NULL").drop("status")]
        )

    def _merge_touched_folders(self) -> None:
        """Merge the latest ingestion batch into ``folders`` if not yet applied. This also recovers an interrupted run."""
        label = f"intake-{self.table.progress().get('intake')}"
        if not self.table.has(label) or self.folders.has(label):
            return
        months_expr = "explode(flatten(array_compact(array(months, earlier_months)))) AS year_month"
        file_months = self.table.written_by(label).selectExpr(
            "city_raw", "earlier_months", months_expr
        )
        has_retractions = expr(
            "bool_or(array_contains(earlier_months, year_month)) AS may_vanish"
        )
        affected_keys = materialize(
            file_months.groupBy(*_FOLDER_MONTH_KEYS).agg(has_retractions)
        )
        file_aggs = self.table.read_around(
            affected_keys,
            lambda df: join_lookup(
                df, affected_keys, _FOLDER_MONTH_KEYS, "left_semi", "file_path"
            ),
        )
        merged = file_aggs.groupBy(*_FOLDER_MONTH_KEYS).agg(
            F.min("file_path").alias("id"), *monthly.merge_agg_exprs()
        )
        self.folders.apply(merged, label, clearing=affected_keys.filter("may_vanish"))


def update_dashboard(
    warehouse: Warehouse,
    weather: str,
    lookups: str | Lookups,
    regions: DataFrame,
    cutoff: str | None = None,
    settings: Settings = DEFAULTS,
    **ingest_options: bool | str | None,
) -> DataFrame:
    """Ingest files, overwrite the three rollups, two reports and four payloads, and return the partial aggregates.

    Each output is replaced atomically and the payloads are written last, so an interrupted run leaves the
    dashboard usable and can be completed by rerunning. ``lookups`` is either the path to the lookup files
    or a ``Lookups`` instance. ``ingest_options`` are passed to ``FileAggregateStore.take_in``.

    Raises:
        NoReadableFilesError: If no file, old or new, can be loaded. Nothing is published in that case.
    """
    resolved_lookups = (
        Lookups.from_files(read_lookup_files(warehouse.spark, lookups))
        if isinstance(lookups, str)
        else lookups
    )
    store = FileAggregateStore(
        warehouse.spark, warehouse.folder("file_tallies"), settings
    )
    store.take_in(weather, cutoff, **ingest_options)
    inspection = weather_files.Inspection.of(store.statuses())
    inspection.require_loaded()
    warehouse.write_table(
        "rejected_files", weather_files.rejected_files(inspection.files)
    )
    partial_aggs = store.located(resolved_lookups)
    stages.store_monthly_directly(
        warehouse, partial_aggs, settings, [col("days").alias("row_count")]
    )
    refresh.finish(warehouse)
    dashboard.write_payloads(warehouse, regions, settings)
    return partial_aggs


def read_monthly_with_row_counts(warehouse: Warehouse) -> DataFrame:
    """Read the monthly table written by ``update_dashboard``, with the number of daily source rows as ``row_count``."""
    return warehouse.spark.read.schema(f"{MONTHLY.ddl}, row_count bigint").parquet(
        warehouse.location("monthly")
    )
