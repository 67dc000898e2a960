"""Base class for streaming jobs, providing an output folder, a checkpoint and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cityclimate.config import DEFAULTS, Settings
from cityclimate.storage.upserts import UpsertTable


class StreamingJob(ABC):
    """A job that commits each micro-batch of a stream as one update to its ``table``.

    The table and checkpoint are stored under ``root``, so restarting with the same root resumes
    the job. Each update is labelled with its batch ID, so a batch that Spark replays after a
    failure is not applied twice.
    """

    schema: str
    keys: tuple[str, ...] = ()
    partition: str
    split_by: str | None = None

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.root = root
        self.settings = settings
        self.table = UpsertTable(
            spark,
            f"{root}/table",
            self.schema,
            self.keys,
            self.partition,
            split_by=self.split_by,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append or upsert for a prepared micro-batch."""

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write a micro-batch's changes unless they are already committed."""
        if self.table.has(label):
            # Spark commits the state of a stateful stream only when its batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.apply(self.changes(batch_df), label)

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        sink = writer.foreachBatch(
            lambda batch_df, batch_id: self.apply_batch(batch_df, f"batch-{batch_id}")
        )
        return sink.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
