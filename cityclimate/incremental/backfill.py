"""Backfill the monthly table after corrections to the city code and coordinate lookups."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from cityclimate.cleaning.lookups import (
    Lookups,
    map_cities_to_provinces,
    filter_valid_coordinates,
)
from cityclimate.cleaning.observations import with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import MissingInput
from cityclimate.functions.parsing import strip
from cityclimate.operators.counters import materialize_with_counts
from cityclimate.operators.ordering import top_k_per_group
from cityclimate.operators.skew import join_lookup
from cityclimate.rollups import monthly
from cityclimate.schemas import MEASURES, MONTHLY
from cityclimate.session import run_concurrently
from cityclimate.sources.archive import SCHEMAS
from cityclimate.storage import files
from cityclimate.storage.scratch import materialize, new_scratch_path
from cityclimate.storage.upserts import UpsertTable, build_bucket_expr
from cityclimate.storage.warehouse import Warehouse

_SCHEMA = ", ".join(
    f"{name} {MONTHLY.types.get(name, 'int')}"
    for name in [*monthly.KEYS, "last_round", *MEASURES]
)

# Maximum number of files per scan, because Spark holds each scan's file listing on the driver.
FILES_PER_SCAN = 50_000


def _get_latest_changes(changes: DataFrame, key_col: str) -> DataFrame:
    return top_k_per_group(
        changes.filter(f"{key_col} IS NOT NULL"),
        [key_col],
        [desc("changed_at"), desc("change_id")],
        1,
    )


def apply_lookup_changes(
    lookups: Lookups,
    code_changes: DataFrame,
    coord_changes: DataFrame,
    province_list: DataFrame,
) -> Lookups:
    """Replace all lookup rows for each changed key with its latest change, even if that change is invalid."""
    latest_codes = _get_latest_changes(code_changes, "city_name").withColumnRenamed(
        "change_id", "line_no"
    )
    provinces = map_cities_to_provinces(latest_codes, province_list)
    latest_coords = _get_latest_changes(
        coord_changes.withColumn("city_raw", strip("city_raw")), "city_raw"
    )
    coordinates = filter_valid_coordinates(
        latest_coords.withColumnRenamed("change_id", "sheet_row")
    )
    return Lookups(
        coordinates.unionByName(
            join_lookup(
                lookups.coordinates, latest_coords, "city_raw", "left_anti", "sheet_row"
            )
        ),
        provinces.unionByName(
            join_lookup(lookups.provinces, provinces, "city", "left_anti")
        ),
    )


def find_affected_cities(
    folders: DataFrame, before: Lookups, after: Lookups
) -> DataFrame:
    """Given distinct ``folders``, return the cities where the province or any folder's coordinate list changed."""

    def resolve_locations(lookups: Lookups, alias: str) -> DataFrame:
        coords_expr = "sort_array(collect_list(struct(sheet_row, struct(lon, lat) AS position))).position"
        return (
            lookups.locate(folders)
            .groupBy("city", "city_raw")
            .agg(expr(f"(max(province), {coords_expr}) AS {alias}"))
        )

    joined = resolve_locations(before, "before").join(
        resolve_locations(after, "after"), ["city", "city_raw"]
    )
    return joined.filter("before != after").select("city").distinct()


class LookupBackfill:
    """The monthly table, stored with its source observations and lookups to support backfills.

    Observations are sorted by city and written to small files, with an index of the city folders in
    each file. A correction round scans only the files for the affected cities and replaces all rows
    for those cities. The updated lookups are committed atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.inputs = Warehouse(spark, root)
        self.table = UpsertTable(
            spark, f"{root}/monthly", _SCHEMA, ["city"], build_bucket_expr("city")
        )

    def start(
        self, raw: DataFrame, lookups: Lookups, rows_per_file: int = 100_000
    ) -> None:
        """Write the observations and the initial monthly table as round 0, unless already committed."""
        if self.table.has("round-0"):
            return
        sorted_df = with_city(raw).orderBy("city", "row_id").drop("city")
        base_path = self.inputs.publish(
            "observations",
            sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet,
        )
        observations = files.read_parquet(
            self.spark, SCHEMAS["weather_rows"], [base_path]
        )
        index = observations.selectExpr(
            "city_raw", "_metadata.file_name AS stored_in"
        ).distinct()
        self.inputs.write_table("index", with_city(index), ["observations"])
        self._replace(0, observations, self._store(lookups))

    def correct(
        self,
        round_id: int,
        code_changes: DataFrame,
        coord_changes: DataFrame,
        province_list: DataFrame,
    ) -> None:
        """Apply a round of lookup corrections, skipping it if ``round_id`` is already committed."""
        if self.table.has(f"round-{round_id}"):
            return
        if not self.table.has("round-0"):
            raise MissingInput(
                f"the monthly table is absent or unfinished at {self.table.root}"
            )
        old_lookups = self._load(self.table.progress())
        paths = self._store(
            apply_lookup_changes(
                old_lookups, code_changes, coord_changes, province_list
            )
        )
        folders = self.inputs.read_table("index").select("city", "city_raw").distinct()
        affected_cities = materialize(
            find_affected_cities(folders, old_lookups, self._load(paths))
        )
        self._replace(
            round_id, self.observations_of(affected_cities), paths, affected_cities
        )

    def observations_of(self, cities: DataFrame) -> DataFrame:
        """Read the stored observations for ``cities``, using the index to prune files.

        Above ``FILES_PER_SCAN`` files, the file names are paginated and each scan is appended to a scratch table.
        """
        index_matches = materialize(
            join_lookup(self.inputs.read_table("index"), cities, "city", "left_semi")
        )
        file_names, counts = materialize_with_counts(
            index_matches.select("stored_in").distinct(), files="true"
        )
        base_path = self.inputs.location("observations")
        schema = SCHEMAS["weather_rows"]

        def scan_files(file_batch: Sequence[Row]) -> DataFrame:
            df = files.read_parquet(
                self.spark,
                schema,
                [f"{base_path}/{row.stored_in}" for row in file_batch],
            )
            return join_lookup(
                df,
                index_matches.select("city_raw").distinct(),
                "city_raw",
                "left_semi",
                spread_by="row_id",
            )

        if counts["files"] <= FILES_PER_SCAN:
            return scan_files(file_names.collect())
        scratch_path = new_scratch_path(self.spark, "table")
        last_file = ""
        while (
            file_batch := file_names.filter(col("stored_in") > last_file)
            .orderBy("stored_in")
            .take(FILES_PER_SCAN)
        ):
            scan_files(file_batch).write.mode("append").parquet(scratch_path)
            last_file = file_batch[-1].stored_in
        return files.read_parquet(self.spark, schema, [scratch_path])

    def _store(self, lookups: Lookups) -> dict[str, str]:
        tables = {"coordinates": lookups.coordinates, "provinces": lookups.provinces}
        writes = (
            partial(self.inputs.publish, name, df.write.parquet)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _load(self, paths: dict[str, str]) -> Lookups:
        return Lookups(
            **{name: self.spark.read.parquet(path) for name, path in paths.items()}
        )

    def _replace(
        self,
        round_id: int,
        raw: DataFrame,
        paths: dict[str, str],
        cities: DataFrame | None = None,
    ) -> None:
        monthly_df = monthly.publish(
            monthly.preaggregate_observations(raw, self._load(paths), self.settings)
        )
        self.table.apply(
            monthly_df.withColumn("last_round", lit(round_id)),
            f"round-{round_id}",
            cities,
            progress=paths,
        )
