"""Helpers for running NumPy code in Spark tasks with bounded memory and materializing intermediate results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cityclimate.operators.reshape import unique_column_name
from cityclimate.session import SQL_DEFAULTS, session_options
from cityclimate.storage.scratch import materialize

# Approximate amount of text a task processes at a time. Each row adds a fixed overhead,
# which also limits the number of rows per slice.
SLICE_BYTES = 2 << 20
ROW_BYTES = 512

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the default Arrow batch size on an externally created session, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SQL_DEFAULTS[_ARROW_BATCH_BYTES_KEY])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes``. The first column must be the text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy() + ROW_BYTES,
            dtype=np.int64,
        )
        split_points = np.linspace(
            0,
            cumulative_bytes[-1],
            max(1, round(cumulative_bytes[-1] / slice_bytes)) + 1,
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(cumulative_bytes, split_points, side="right"))
        ):
            yield batch.slice(start, stop - start)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    function: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``function`` receives one Arrow array per input, in slices of bounded size, and returns one
    array or list per output column. The first input must be the text.
    """
    set_default_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, structs)):
            columns = zip(function(*batch.columns), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in columns],
                fields=fields,
            )

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "annotation")
    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    udf = arrow_udf(apply, result_type).asNondeterministic()
    return flatten_struct(df.withColumn(result_col, udf(input_struct)), result_col)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD for character-level processing."""
    return make_valid_utf8(text_or_empty(column))


class _PickledByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def materialize_to_storage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage and clean up its upstream shuffle files."""
    options = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with session_options(df.sparkSession, options):
        return materialize(df, *partition_by)


def compute_num_partitions(
    spark: SparkSession, num_items: int, items_per_task: int
) -> int:
    """Return enough partitions to use every core and give each task at most about ``items_per_task`` items."""
    return max(spark.sparkContext.defaultParallelism, -(-num_items // items_per_task))
