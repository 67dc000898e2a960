"""Queries that read delivered files."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.sources import lookup_files, weather_files
from cityclimate.sources.archive import read_table, table_path
from cityclimate.sources.stations import station_files
from cityclimate.storage import files
from cityclimate.storage.warehouse import Warehouse


def _read_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's ``weather_files`` table, falling back to the city folders in ``data_dir``."""
    path = table_path(data_dir, "weather_files")
    return station_files(spark, path if files.exists(spark, path) else data_dir).read()


def load_weather_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the records of all station files into one raw table with sequential ids.

    ``data_dir`` is an archive or a tree of city folders. Unreadable files are skipped and
    listed in the ``rejected_files`` output table.
    """
    delivery = weather_files.load_files(_read_station_files(spark, data_dir))
    Warehouse(spark, output_dir).write_table("rejected_files", delivery.rejected)
    return delivery.rows


def weather_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each file's load status and any rejection reason. Writes ``file_audit`` and ``rejected_files``."""
    warehouse = Warehouse(spark, output_dir)
    inspected = weather_files.inspect_and_materialize(
        _read_station_files(spark, data_dir)
    ).files
    audit = warehouse.write_table("file_audit", weather_files.audit_files(inspected))
    warehouse.write_table("rejected_files", weather_files.rejected_files(audit))
    return audit


def load_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered city lists, with each record's position in its file."""
    return lookup_files.read_city_lists(read_table(spark, data_dir, "lookup_files"))


def load_province_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered province lists, with each record's position in its file."""
    return lookup_files.read_province_lists(read_table(spark, data_dir, "lookup_files"))


def load_coordinate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered coordinate sheets, with each record's position in its file."""
    return lookup_files.read_coordinate_sheets(
        read_table(spark, data_dir, "lookup_files")
    )
