"""Tests for shuffles and write amplification when merging a delivery."""

from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cityclimate.incremental.deliveries import DeliveryStore
from cityclimate.storage import upserts
from tests.support import jobs_run, make_observation, table, to_sorted_tuples


def test_log_appends_write_each_row_once_without_shuffle(spark, tmp_path, monkeypatch):
    def make_delivery(month: int, cities: str):
        rows = (
            make_observation(
                city, "2024-05-01", row_id=month, received_at=datetime(2024, month, 1)
            )
            for city in cities
        )
        return table(spark, "weather_rows", rows)

    monkeypatch.setattr(upserts, "BUCKET_BYTES", 256)
    store = DeliveryStore(spark, str(tmp_path))
    store.merge(make_delivery(6, "甲乙"))
    store.merge(make_delivery(8, "乙丙"))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "log").rglob("*.parquet")
        )
        == 4
    )
    with jobs_run(spark) as jobs:
        store.log.apply(
            make_delivery(9, "甲").withColumn("merge_id", lit("unfinished"))
        )
    assert len(jobs) == 1
    assert to_sorted_tuples(store.read().select("city_raw", "row_id")) == [
        ("丙", 8),
        ("乙", 8),
        ("甲", 6),
    ]
