"""A streaming monthly table in which a resent file retracts the rows of its earlier deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import with_city
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.skew import join_lookup
from cityclimate.rollups import monthly
from cityclimate.schemas import MEASURES, MONTHLY
from cityclimate.storage.scratch import materialize
from cityclimate.storage.upserts import UpsertTable, build_bucket_expr
from cityclimate.streaming.job import StreamingJob

_FILE_KEYS = ("city", "city_raw", "file_name")
_CITY_MONTH_KEYS = ["city", "year_month"]
_DELIVERY_MONTH_KEYS = [*_FILE_KEYS, "received_at", "year_month"]
_DELIVERY_MONTH_DDL = "city string, city_raw string, file_name string, received_at timestamp_ntz, year_month string"


class ResentFiles(StreamingJob):
    """Maintains three tables, which each batch updates in this order. Raw observations are not stored.

    - ``table``: a narrow index of the months covered by each file's latest delivery, hash-partitioned by file.
    - ``tallies``: that delivery's partial aggregates per month. A min or max cannot be retracted from an
      aggregate, so each affected city-month is recomputed from the partial aggregates of its files.
    - ``months``: the monthly table.

    The last two are partitioned by month and then by city, so a batch scans only the months that it
    adds to or retracts.

    Undated rows are indexed with a null month, since they also supersede earlier deliveries. A
    retracted month is written once more with the ``retracted`` flag, so the retraction is not lost
    if the job stops between table updates.
    """

    schema = f"{_DELIVERY_MONTH_DDL}, retracted boolean, touched boolean"
    keys = _FILE_KEYS
    partition = build_bucket_expr("city_raw, file_name")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root, settings)
        self.lookups = lookups

        def create_monthly_table(name: str, schema: str, *keys: str) -> UpsertTable:
            return UpsertTable(
                spark,
                f"{root}/{name}",
                schema,
                [*keys, "year_month"],
                "year_month",
                split_by="city",
            )

        column_defs = (
            f"{name} {MONTHLY.types.get(name, 'bigint')}"
            for name in [*monthly.KEYS, "row_count", *MEASURES]
        )
        self.tallies = create_monthly_table(
            "tallies",
            f"{_DELIVERY_MONTH_DDL}, id bigint, {monthly.AGG_BUFFER_DDL}",
            *_FILE_KEYS,
        )
        self.months = create_monthly_table("months", ", ".join(column_defs), "city")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the months of each file in a pre-aggregated batch, with ``touched`` and ``retracted`` flags."""
        existing_df = (
            self.table.read(matching=batch_df)
            .filter("NOT retracted")
            .selectExpr(*_DELIVERY_MONTH_KEYS, "false AS is_new")
        )
        combined_df = existing_df.union(
            batch_df.selectExpr(*_DELIVERY_MONTH_KEYS, "true")
        ).repartition(*_FILE_KEYS)
        merged_df = combined_df.groupBy(*_DELIVERY_MONTH_KEYS).agg(
            bool_or("is_new").alias("has_new"), bool_and("is_new").alias("only_new")
        )
        is_superseded = col("received_at") < F.max("received_at").over(
            Window.partitionBy(*_FILE_KEYS)
        )
        flagged_df = merged_df.withColumn("retracted", is_superseded).filter(
            "NOT (retracted AND only_new)"
        )
        return flagged_df.withColumn("touched", expr("retracted OR has_new"))

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.months.has(label):
            return
        partial_aggs_df = monthly.preaggregate_folders(
            batch_df, self.settings, "file_name", "received_at", keep_undated=True
        )
        incoming_df = materialize(with_city(partial_aggs_df))
        super().apply_batch(incoming_df, label)
        affected_df = self.table.written_by(label).filter(
            "touched AND year_month IS NOT NULL"
        )
        self._update_tallies(incoming_df, affected_df, label)
        self._update_months(
            materialize(affected_df.select(*_CITY_MONTH_KEYS).distinct()), label
        )

    def read(self) -> DataFrame:
        return self.months.read()

    def _update_tallies(
        self, incoming_df: DataFrame, affected_df: DataFrame, label: str
    ) -> None:
        combined_df = self.tallies.read_around(affected_df).unionByName(incoming_df)
        active_df = join_lookup(
            combined_df,
            affected_df.filter("NOT retracted"),
            _DELIVERY_MONTH_KEYS,
            "left_semi",
        )
        merged_df = active_df.groupBy(*_DELIVERY_MONTH_KEYS).agg(
            F.min("id").alias("id"), *monthly.merge_agg_exprs()
        )
        self.tallies.apply(merged_df, label, clearing=affected_df.filter("retracted"))

    def _update_months(self, affected_df: DataFrame, label: str) -> None:
        candidates_df = self.tallies.read_around(affected_df)
        partial_aggs_df = materialize(
            join_lookup(
                candidates_df,
                affected_df,
                _CITY_MONTH_KEYS,
                "left_semi",
                spread_by="file_name",
            )
        )
        monthly_df = monthly.with_measures(
            monthly.merge_partial_aggs(
                monthly.locate_partial_aggs(partial_aggs_df, self.lookups, "file_name")
            )
        )
        self.months.apply(
            monthly_df.withColumnRenamed("days", "row_count"),
            label,
            clearing=affected_df,
        )
