"""Command-line interface. Every command reads and writes under the ``--output`` directory."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cityclimate.cleaning.lookups import Lookups
from cityclimate.config import Settings
from cityclimate.errors import InvalidInput, MissingInput
from cityclimate.incremental import nightly, restatements
from cityclimate.plans import refresh, retention, stages
from cityclimate.profiles import profile
from cityclimate.reports import dashboard, maps
from cityclimate.schemas import TABLES
from cityclimate.session import build_session
from cityclimate.sources.lookup_files import read_lookup_files
from cityclimate.storage import csv_tables, downloads, files
from cityclimate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _build_settings(args: argparse.Namespace) -> Settings:
    try:
        return Settings(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(Settings)
            }
        )
    except ValueError as error:
        raise InvalidInput(str(error)) from None


def _read_regions(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.regions is None:
        return maps.china_regions(warehouse.spark)
    files.require_path(warehouse.spark, args.regions, "table of map regions")
    return warehouse.spark.read.parquet(args.regions)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the four tables and both reports from station files and lookup files."""
    spark = warehouse.spark
    settings = _build_settings(args)
    refresh.refresh_from_files(
        spark,
        args.weather,
        args.lookups,
        warehouse.root,
        settings,
        args.keep_observations,
    )


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append station files to the observations stored by a refresh. The next relocate includes them."""
    if not refresh.append_files(
        warehouse, args.weather, args.name, _build_settings(args)
    ):
        logger.warning(
            "Nothing was added, since the load %s is there already",
            args.name or args.weather,
        )


def _relocate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update all outputs from the stored observations to reflect appended loads or changed lookups or settings."""
    lookups = Lookups.from_files(read_lookup_files(warehouse.spark, args.lookups))
    refresh.refresh_from_buckets(warehouse, lookups, _build_settings(args))


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally ingest new station files and update the dashboard."""
    regions = _read_regions(warehouse, args)
    settings = _build_settings(args)
    corrections = {
        name: getattr(args, name) for name in ("rewritten", "withdrawn", "changes")
    }
    nightly.update_dashboard(
        warehouse,
        args.weather,
        args.lookups,
        regions,
        args.before,
        settings,
        **corrections,
    )


def _resume(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Resume an interrupted refresh from its stored tables and settings."""
    logger.info("Wrote %s", ", ".join(refresh.finish(warehouse)) or "nothing")


def _stage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a single stage from its stored inputs and settings."""
    refresh.rebuild(warehouse, [args.name])


def _profile(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write chart data for all cities, or chart points for one city, from the daily table."""
    if args.city is None:
        profile.store_profiles(warehouse)
    else:
        warehouse.write_table(
            "city_profile", profile.profile_city(warehouse, args.city)
        )


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the dashboard's four JSON payloads from a completed refresh."""
    dashboard.write_payloads(
        warehouse, _read_regions(warehouse, args), stages.read_run_settings(warehouse)
    )


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export stored tables as CSV with Chinese headers."""
    for table in args.tables:
        print(
            csv_tables.export_csv(
                warehouse, table, warehouse.read_table(table), args.bom
            )
        )


def _downloads(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the stored tables as spreadsheet downloads per province, with a manifest."""
    downloads.publish_downloads(
        warehouse,
        {name: warehouse.read_table(name) for name in TABLES},
        args.records_per_file,
    )
    print(warehouse.location("downloads"))


def _compare(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the city-months that differ between two stored versions of the monthly table."""
    restatements.write_restatements(warehouse, args.old, args.new)


def _locate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print an output's current directory. For a patched table, print all its directories, one per line."""
    print(*warehouse.data_folders(args.name), sep="\n")


def _leftovers(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """List old versions, compacted updates and scratch tables that are no longer referenced."""
    for folder in (
        retention.build_inventory(warehouse)
        .filter("NOT needed")
        .orderBy("path")
        .collect()
    ):
        print(folder.path)


def _parse_query_option(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` into a query argument, inferring the type from its default. Tuples are comma-separated."""
    name, _, text = assignment.partition("=")
    parameter = inspect.signature(query).parameters.get(name)
    default = parameter and parameter.default
    value_type = type(default[0] if isinstance(default, tuple) else default)
    if value_type not in (str, int, float):
        raise InvalidInput(f"{query.__name__} has no option {name!r}")
    try:
        convert = float if parameter.annotation is float else value_type
        return name, (
            tuple(map(convert, text.split(",")))
            if isinstance(default, tuple)
            else convert(text)
        )
    except ValueError:
        raise InvalidInput(f"{text!r} is no value for {name}") from None


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run any query on an archive and write its result as Parquet."""
    common_options = {"settings": _build_settings(args), "output_dir": warehouse.root}
    options = {
        name: value
        for name, value in common_options.items()
        if name in inspect.signature(args.query).parameters
    }
    options.update(
        _parse_query_option(args.query, assignment) for assignment in args.set
    )
    warehouse.write_table(
        f"results/{args.query.__name__}",
        args.query(warehouse.spark, args.archive, **options),
    )


def _find_query(name: str) -> Callable:
    package, _, function = name.partition(".")
    try:
        return pkgutil.resolve_name(
            f"cityclimate.{package}.queries:{function or package}"
        )
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; write it as analytics.heat_waves"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    settings_parser, weather_parser, lookups_parser, regions_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    for field in dataclasses.fields(Settings):
        kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        option = f"--{field.name.replace('_', '-')}"
        settings_parser.add_argument(
            option, default=field.default, help="default: %(default)s", **kwargs
        )
    weather_parser.add_argument(
        "--weather",
        required=True,
        help="a tree of <city>/*.csv, or a Parquet table of files",
    )
    lookups_parser.add_argument(
        "--lookups",
        required=True,
        help="where city.txt, province.txt and coordinates.csv are",
    )
    regions_parser.add_argument(
        "--regions", help="a Parquet table; default: the map of China"
    )

    parser = argparse.ArgumentParser(
        prog="cityclimate", description="Daily city weather on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of the stored outputs"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, weather_parser, lookups_parser, settings_parser
    )
    refresh_parser.add_argument(
        "--keep-observations",
        action="store_true",
        help="also store them in buckets, for relocate",
    )
    append_parser = add_command("append", _append, weather_parser, settings_parser)
    append_parser.add_argument(
        "--name", help="a load of a known name is not added again; default: its path"
    )
    add_command("relocate", _relocate, lookups_parser, settings_parser)
    update_parser = add_command(
        "update",
        _update,
        weather_parser,
        lookups_parser,
        regions_parser,
        settings_parser,
    )
    update_parser.add_argument("--before", help="leave later files (UTC) unread")
    update_parser.add_argument(
        "--rewritten",
        action="store_true",
        help="also replace known files that were modified since",
    )
    update_parser.add_argument(
        "--withdrawn",
        action="store_true",
        help="also stop counting known files that are gone",
    )
    update_parser.add_argument(
        "--changes",
        help="a Parquet table of later writes and withdrawals, for a table of files",
    )
    add_command("resume", _resume)
    add_command("stage", _stage).add_argument("name", choices=refresh.DERIVED_STAGES)
    add_command("profile", _profile).add_argument(
        "--city", help="a stored city name, ending in 市"
    )
    add_command("dashboard", _dashboard, regions_parser)
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=list(TABLES)
    )
    export_parser.add_argument(
        "--bom", action="store_true", help="start each file with a byte-order mark"
    )
    add_command("downloads", _downloads).add_argument(
        "--records-per-file", type=int, default=downloads.RECORDS_PER_FILE
    )
    compare_parser = add_command("compare", _compare)
    compare_parser.add_argument("old", help="such as out/monthly/v000001")
    compare_parser.add_argument("new")
    add_command("locate", _locate).add_argument(
        "name", help="such as yearly or dashboard/map_data"
    )
    add_command("leftovers", _leftovers)
    query_parser = add_command("query", _query, settings_parser)
    query_parser.add_argument(
        "query", type=_find_query, help="such as analytics.heat_waves"
    )
    query_parser.add_argument(
        "--archive", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as first_date=2024-06-01",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cityclimate").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(), args.output), args)
    except (InvalidInput, MissingInput) as error:
        print(f"cityclimate: {error}", file=sys.stderr)
        return 1
    return 0
