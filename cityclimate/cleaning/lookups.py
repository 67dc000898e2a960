"""Lookup tables for city coordinates and provinces.

Both lookups grow with the number of cities, so neither is assumed to be small enough to broadcast.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from cityclimate.functions.parsing import canonical_code, number, strip
from cityclimate.operators.ordering import add_row_number
from cityclimate.operators.skew import fits_broadcast, join_lookup
from cityclimate.session import run_concurrently
from cityclimate.sources import lookup_files
from cityclimate.sources.archive import read_table
from cityclimate.storage.scratch import materialize


def filter_valid_coordinates(sheet: DataFrame) -> DataFrame:
    """Return the rows with a numeric longitude and latitude, with names trimmed. Duplicate names are kept."""
    parsed = sheet.select(
        "sheet_row",
        strip("city_raw").alias("city_raw"),
        number("lon").alias("lon"),
        number("lat").alias("lat"),
    )
    return parsed.filter("lon IS NOT NULL AND lat IS NOT NULL")


def map_cities_to_provinces(
    city_codes: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Map each listed ``city`` to one ``province``, or null if its province code has no match.

    Duplicate city names and province codes are resolved by keeping the highest ``line_no``.
    """
    code = canonical_code("province_code")
    named_cities = city_codes.filter("city_name IS NOT NULL")
    cities = named_cities.groupBy(col("city_name").alias("city")).agg(
        max_by(code, "line_no").alias("code")
    )
    provinces = province_codes.groupBy(code.alias("code")).agg(
        max_by("province_name", "line_no").alias("province")
    )
    return join_lookup(cities, provinces, "code", spread_by="city").select(
        "city", "province"
    )


def read_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city-to-province lookup from an archive. See ``map_cities_to_provinces``."""
    return map_cities_to_provinces(
        read_table(spark, data_dir, "city_codes"),
        read_table(spark, data_dir, "province_codes"),
    )


def read_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinate lookup from an archive. See ``filter_valid_coordinates``."""
    return filter_valid_coordinates(read_table(spark, data_dir, "city_coords"))


def join_provinces(
    df: DataFrame, provinces: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add ``province``, dropping rows whose city has none. See ``join_lookup`` for ``spread_by``."""
    return join_lookup(
        df, provinces.filter("province IS NOT NULL"), "city", "inner", spread_by
    )


@dataclass(frozen=True)
class Lookups:
    """The lookup tables produced by ``filter_valid_coordinates`` and ``map_cities_to_provinces``."""

    coordinates: DataFrame
    provinces: DataFrame

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        """Build the lookups from the ``city_coords``, ``city_codes`` and ``province_codes`` tables."""
        return cls(read_coordinates(spark, data_dir), read_provinces(spark, data_dir))

    @classmethod
    def from_files(cls, files: DataFrame) -> "Lookups":
        """Build the lookups from source files, concatenating files of the same type in path order."""
        order_cols = ["file_path", "line_no"]

        def load_coordinates() -> DataFrame:
            sheet = add_row_number(
                lookup_files.read_coordinate_sheets(files), order_cols, "sheet_row"
            )
            return materialize(filter_valid_coordinates(sheet))

        def load_provinces() -> DataFrame:
            code_tables = lookup_files.read_city_lists(
                files
            ), lookup_files.read_province_lists(files)
            return materialize(
                map_cities_to_provinces(
                    *(
                        df.withColumn("line_no", struct(*order_cols))
                        for df in code_tables
                    )
                )
            )

        return cls(
            *reversed(
                run_concurrently(files.sparkSession, load_provinces, load_coordinates)
            )
        )

    def materialized(self) -> "Lookups":
        """Return a materialized copy, so a job that reuses the lookups computes them only once."""
        writes = (
            partial(materialize, lookup)
            for lookup in (self.coordinates, self.provinces)
        )
        return Lookups(*run_concurrently(self.provinces.sparkSession, *writes))

    def are_small(self) -> bool:
        """Return whether both lookups are small enough to broadcast."""
        return fits_broadcast(self.coordinates) and fits_broadcast(self.provinces)

    def locate(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Add ``sheet_row``, ``lon``, ``lat`` and ``province``, with nulls where a lookup has no match.

        Coordinates are joined on the folder name ``city_raw``, producing one row per matching sheet
        row. Provinces are joined on the normalised ``city``. Pass ``spread_by`` if ``df`` is not yet
        aggregated per folder; see ``join_lookup``.
        """
        with_coordinates = join_lookup(
            df, self.coordinates, "city_raw", spread_by=spread_by
        )
        return join_lookup(
            with_coordinates, self.provinces, "city", spread_by=spread_by
        )
