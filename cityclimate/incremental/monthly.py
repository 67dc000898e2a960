"""Maintain the monthly table with incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cityclimate.cleaning.lookups import Lookups
from cityclimate.config import DEFAULTS, Settings
from cityclimate.rollups import monthly
from cityclimate.schemas import MEASURES, MONTHLY
from cityclimate.storage.scratch import checkpoint
from cityclimate.storage.upserts import UpsertTable

_PUBLISHED_TYPES = {
    name: MONTHLY.types.get(name, "int")
    for name in [*monthly.KEYS, "last_load", *MEASURES]
}
_STORED_TYPES = _PUBLISHED_TYPES | monthly.PARTIAL_AGG_TYPES


class IncrementalMonthlyTable:
    """The monthly table, stored with the partial aggregates used to compute its rounded measures.

    Each load is pre-aggregated separately and merged into the stored aggregates of the affected city-months.
    Earlier observations and other months are never reread, and unaffected city-months are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        settings: Settings = DEFAULTS,
    ) -> None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _STORED_TYPES.items())
        self.table = UpsertTable(
            spark, root, schema, monthly.KEYS, "year_month", split_by="city"
        )
        self.lookups = lookups
        self.settings = settings

    def add_load(self, load_id: int, raw: DataFrame) -> None:
        """Merge a load of raw rows into the table, including late-arriving data of any age.

        The table tracks high-water marks for ``received_at`` and ``row_id`` per load. If a load is
        resubmitted, only rows above either mark are processed, so an open load can keep growing.
        The aggregates and the marks come from a single scan, so they always cover the same rows.
        """
        progress_key = f"load-{load_id}"
        watermarks = self.table.progress().get(progress_key, [None, None])
        prev_arrival = lit(watermarks[0]).cast("timestamp_ntz")
        prev_id = lit(watermarks[1]).cast("bigint")
        if watermarks[1] is not None:
            raw = raw.filter(
                (col("received_at") > prev_arrival) | (col("row_id") > prev_id)
            )
        watermark_aggs = {"last_arrival": F.max("received_at"), "last_id": F.max("id")}
        load_aggs = checkpoint(
            monthly.preaggregate_observations(
                raw, self.lookups, self.settings, **watermark_aggs
            )
        )
        last_arrival = greatest(F.max("last_arrival"), prev_arrival)
        last_id = greatest(F.max("last_id"), prev_id)
        new_watermarks = list(
            load_aggs.agg(last_arrival.cast("string"), last_id).first()
        )
        if new_watermarks == watermarks:
            return
        incoming = load_aggs.drop(*watermark_aggs)
        existing = self.table.read(matching=incoming).select(
            *incoming.columns, "last_load"
        )
        combined = existing.unionByName(incoming.withColumn("last_load", lit(load_id)))
        merged = monthly.merge_partial_aggs(
            combined, F.max("last_load").alias("last_load")
        )
        self.table.apply(
            monthly.with_measures(merged).select(*_STORED_TYPES),
            progress={progress_key: new_watermarks},
        )

    def read(self) -> DataFrame:
        """Return the monthly table without ``id``, plus the ``last_load`` that updated each row."""
        return self.table.read().select(*_PUBLISHED_TYPES)
