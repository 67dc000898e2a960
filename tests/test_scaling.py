"""Test the query plan properties that large-scale runs depend on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cityclimate.analytics import queries as analytics
from cityclimate.cleaning import queries as cleaning
from cityclimate.operators import ordering, skew
from cityclimate.plans.queries import daily_table
from cityclimate.reports.queries import monthly_top_cities
from cityclimate.session import session_options
from cityclimate.sources.queries import load_weather_files
from cityclimate.spatial import neighbours, zones
from cityclimate.storage import scratch
from tests.support import (
    disable_broadcast_and_coalesce,
    make_observation,
    plan,
    to_sorted_tuples,
    write_archive,
)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Write a skewed archive in which one folder is a hot key and maps to the same city as a small folder."""
    folders = ["甲"] * 21_000 + ["甲县", "乙", "丙"] * 40
    return write_archive(
        tmp_path_factory.mktemp("lopsided"),
        weather_rows=[
            make_observation(name, f"2024-05-{n % 27 + 1:02d}", f"{n % 31}°")
            for n, name in enumerate(folders)
        ],
        city_codes=[{"city_name": "甲市", "province_code": "1"}],
        province_codes=[{"province_code": "1", "province_name": "子省"}],
        city_coords=[{"city_raw": name, "lon": "1", "lat": "2"} for name in "甲甲乙"],
    )


def test_lookups_are_broadcast_only_when_small(spark, lopsided):
    assert "SortMergeJoin" not in plan(cleaning.read_daily(spark, lopsided))
    with disable_broadcast_and_coalesce(spark):
        shuffle_plan = plan(cleaning.read_daily(spark, lopsided))
    assert (
        "Broadcast" not in shuffle_plan
        and len(
            re.findall(r"Exchange hashpartitioning\(city_raw#\d+, _salt", shuffle_plan)
        )
        == 2
    )


def test_ranking_prunes_to_three_columns_and_runs_in_the_jvm(spark, sample):
    ranking_plan = plan(monthly_top_cities(spark, sample))
    assert (
        "ReadSchema: struct<city_raw:string,date_raw:string,low_raw:string>"
        in ranking_plan
    )
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop", ranking_plan
    )
    assert re.search(r"WindowGroupLimit .*Partial", ranking_plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.comfort_streaks,
        analytics.fill_short_gaps,
        analytics.rolling_weather_trends,
        analytics.seasonal_wind,
        analytics.temperature_anomalies,
    ],
)
def test_per_city_queries_shuffle_by_city_at_most_once(spark, sample, query):
    assert (
        re.findall(r"Exchange \w+\(city#\d+, \d+\)", plan(query(spark, sample)))[1:]
        == []
    )


def test_latest_city_day_scans_once_and_applies_group_limit_before_shuffle(
    spark, lopsided
):
    query_plan = plan(cleaning.latest_city_day(spark, lopsided))
    assert query_plan.count("FileScan") == query_plan.count(
        "Exchange"
    ) == 1 and re.search(r"WindowGroupLimit .*Partial", query_plan)


def test_invalid_rows_are_quarantined_without_sorting_by_status(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    rows = [make_observation("甲", "2024-05-01", low) for low in ["20°", "warm"] * 3]
    rejected_df = cleaning.strict_validation(
        spark, write_archive(tmp_path / "in", weather_rows=rows), str(tmp_path / "out")
    )
    assert to_sorted_tuples(rejected_df.select("row_id")) == [(1,), (3,), (5,)]
    # Spark falls back to a sort-based write as soon as the number of open writers reaches the limit.
    assert (
        writer_limits == [3]
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_ids_are_assigned_by_sorting_only_paths_and_counts(spark, sample, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or scratch.checkpoint(df),
    )
    assert "rangepartitioning" not in plan(load_weather_files(spark, sample))
    (counts_plan,) = map(plan, checkpointed_dfs)
    assert (
        "rangepartitioning" in counts_plan
        and "ReadSchema: struct<file_path:string,piece:int,row_count:bigint>"
        in counts_plan
    )


def test_spatial_joins_avoid_partition_skew_for_colocated_cities(spark, monkeypatch):
    num_cities = 21_000
    original_join = skew.SaltedJoiner.join
    max_partition_fractions = []

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(partition_sizes) > num_cities / 2:
            max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(skew.SaltedJoiner, "join", spy_join)
    cities_df = spark.range(num_cities).selectExpr("format_string('c%05d', id) AS city")
    star_graph_df = scratch.materialize(
        cities_df.selectExpr(
            "city", "if(city = 'c00000', 'c00001', 'c00000') AS neighbour"
        )
    )
    daily_df = cities_df.selectExpr(
        "city",
        "date('2024-05-01') AS date",
        "if(city = 'c00007', 0D, 20D) AS temp_low",
        "200D AS aqi",
    )
    with disable_broadcast_and_coalesce(spark):
        outliers_df = neighbours.find_outlier_lows(
            daily_df, star_graph_df.union(spark.sql("SELECT 'c00007', 'c00008'"))
        )
        assert to_sorted_tuples(outliers_df.select("city", "difference")) == [
            ("c00007", -20)
        ]
        assert to_sorted_tuples(
            zones.pollution_episodes(
                daily_df, neighbours.build_neighbour_edges(star_graph_df)
            ).select("cities")
        ) == [(num_cities,)]
        suggestions_df = neighbours.suggest_provinces(
            cities_df,
            spark.sql("SELECT 'c00009' AS city, '子省' AS province"),
            star_graph_df,
        )
        assert to_sorted_tuples(suggestions_df.groupBy("hops").count()) == [
            (1, 1),
            (2, num_cities - 2),
        ]
    assert len(max_partition_fractions) >= 4 and max(max_partition_fractions) < 0.35


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert scratch.materialize(scratch.checkpoint(spark.range(3))).count() == 3
    assert list(tmp_path.glob("*/rdd-*")) and list(tmp_path.glob("*/table-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_application_folder(
            SimpleNamespace(sparkContext=fake_context, conf={})
        )
