"""A raw table in which a redelivered file fully replaces its previous version."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, row_number

from cityclimate.cleaning.observations import parse
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import count_comfortable
from cityclimate.operators.skew import join_lookup
from cityclimate.sources.archive import SCHEMAS
from cityclimate.storage.scratch import materialize
from cityclimate.storage.upserts import UpsertTable, build_bucket_expr

FILE_KEYS = ["city_raw", "file_name"]
DELIVERY_KEYS = [*FILE_KEYS, "received_at"]


def get_latest_deliveries(raw: DataFrame) -> DataFrame:
    """Return the rows of each file's latest delivery. A delivery is a file's rows with the same ``received_at``.

    Superseded deliveries are rare, so the anti join usually avoids a shuffle.
    """
    row_num = row_number().over(
        Window.partitionBy(*FILE_KEYS).orderBy(desc("received_at"))
    )
    superseded = materialize(
        raw.select(*DELIVERY_KEYS)
        .distinct()
        .withColumn("age", row_num)
        .filter("age > 1")
        .drop("age")
    )
    return join_lookup(
        raw, superseded, DELIVERY_KEYS, "left_anti", spread_by="row_id"
    ).select(*raw.columns)


class DeliveryStore:
    """The latest delivery of every file, stored as a ``log`` of raw rows and a ``manifest`` with one row per file.

    A merge reads only the manifest. It appends rows to the log, and they become visible once the
    merge ID is committed to the manifest. Compaction drops rows that the manifest does not reference.
    The log is never queried by file, so it is unpartitioned and rows are written without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        bucket_expr = build_bucket_expr(", ".join(FILE_KEYS))
        manifest_schema = "city_raw string, file_name string, received_at timestamp_ntz, merge_id string"
        self.manifest = UpsertTable(
            spark, f"{root}/manifest", manifest_schema, FILE_KEYS, bucket_expr
        )
        log_schema = f"{SCHEMAS['weather_rows']}, merge_id string"
        self.log = UpsertTable(
            spark, f"{root}/log", log_schema, still_needed=self._named
        )

    def merge(self, raw: DataFrame) -> None:
        """Atomically upsert each delivery in ``raw`` as a whole, if it is the latest for its file.

        Merging a delivery twice, or an older delivery after a newer one, is a no-op.
        """
        incoming = materialize(raw.select(*DELIVERY_KEYS).distinct())
        existing = self.manifest.read(matching=incoming).select(
            *DELIVERY_KEYS, lit(False).alias("incoming")
        )
        row_num = row_number().over(
            Window.partitionBy(*FILE_KEYS).orderBy(desc("received_at"), "incoming")
        )
        ranked = (
            existing.union(incoming.withColumn("incoming", lit(True)))
            .withColumn("age", row_num)
            .filter("incoming")
        )
        stale = materialize(ranked.filter("age > 1").select(*DELIVERY_KEYS))
        merge_id = lit(uuid.uuid4().hex)
        self.log.apply(
            join_lookup(raw, stale, DELIVERY_KEYS, "left_anti", "row_id").withColumn(
                "merge_id", merge_id
            )
        )
        self.manifest.apply(ranked.filter("age = 1").withColumn("merge_id", merge_id))

    def read(self) -> DataFrame:
        """Return the raw rows of each file's latest delivery."""
        return self._named(self.log.read()).drop("merge_id")

    def _named(self, df: DataFrame) -> DataFrame:
        """Keep rows referenced by the manifest. Few files are unreferenced, so ``df`` is usually not shuffled."""
        join_keys = [*FILE_KEYS, "merge_id"]
        unreferenced = materialize(
            df.select(*join_keys)
            .distinct()
            .join(self.manifest.read(), join_keys, "left_anti")
        )
        return join_lookup(
            df.dropna(subset=join_keys), unreferenced, join_keys, "left_anti", "row_id"
        ).select(*df.columns)


def summarize_files(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each file's row count, minimum ``row_id`` and number of rows in the comfort range."""
    by_file = parse(raw, settings).groupBy(*FILE_KEYS)
    return by_file.agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        count_comfortable().alias("comfort_rows"),
    )
