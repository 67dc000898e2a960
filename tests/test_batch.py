"""End-to-end tests for the batch pipeline, from source files to output documents, mostly via the CLI."""

import csv
import shutil

import pytest

from cityclimate import InvalidInput, Settings
from cityclimate.analytics.queries import date_range_comparison
from cityclimate.cleaning.queries import strict_validation
from cityclimate.cli import main
from cityclimate.plans import queries
from cityclimate.schemas import DAILY
from cityclimate.sources.archive import read_table
from tests.support import (
    assert_same_table,
    make_observation,
    plan,
    read_stored_table,
    to_sorted_tuples,
    write_archive,
)


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    rows = [
        make_observation("甲", "2024-05-01"),
        make_observation("甲", "2024-02-30", "18℃"),
        make_observation("甲", None, ""),
    ]
    data_dir = write_archive(tmp_path / "archive", weather_rows=rows)
    assert strict_validation(spark, data_dir, str(tmp_path)).count() == 2
    validated_df = read_stored_table(spark, tmp_path, "validated").select(
        "row_id", "low_raw", "verdict"
    )
    assert to_sorted_tuples(validated_df) == [
        (0, "20°", "accepted"),
        (1, "18℃", "quarantined"),
        (2, "", "accepted"),
    ]
    for job in (strict_validation, queries.daily_table, queries.yearly_table):
        with pytest.raises(InvalidInput, match="row 1"):
            job(spark, data_dir, settings=Settings(strict=True))


def test_cli_runs_query_with_settings(spark, sample, tmp_path):
    command = [
        "query",
        "reports.yearly_top_cities",
        "--archive",
        sample,
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--yearly-top-cities", "2"]) == 0
    assert read_stored_table(spark, tmp_path, "results/yearly_top_cities").count() == 2


def test_cli_sets_query_options(spark, sample, tmp_path, capsys):
    command = [
        "query",
        "analytics.date_range_comparison",
        "--archive",
        sample,
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                *command,
                "--set",
                "first_date=2024-01-01",
                "--set",
                "last_date=2024-01-31",
            ]
        )
        == 0
    )
    expected_df = date_range_comparison(spark, sample, "2024-01-01", "2024-01-31")
    assert_same_table(
        read_stored_table(spark, tmp_path, "results/date_range_comparison"), expected_df
    )
    assert main([*command, "--set", "spark=1"]) == 1
    assert "no option 'spark'" in capsys.readouterr().err
