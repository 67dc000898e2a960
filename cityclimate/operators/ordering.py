"""Ranking and consecutive ids without shuffling a whole table into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33

# Ids that differ only in this many low bits form a block.
_BLOCK_BITS = 16


def _partition_offset(checkpointed_df: DataFrame, value: str) -> Column:
    """Return an expression for the sum of the integer ``value`` over all preceding partitions of a checkpoint."""
    sums = dict(
        checkpointed_df.groupBy(spark_partition_id())
        .agg(expr(f"sum({value})"))
        .collect()
    )
    offsets = list(
        accumulate(
            (sums.get(partition_id, 0) for partition_id in range(max(sums, default=0))),
            initial=0,
        )
    )
    return expr(
        f"from_json('{json.dumps(offsets)}', 'array<bigint>')[spark_partition_id()]"
    )


def add_row_number(
    df: DataFrame, order_by: Order, name: str = "id", start: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers, using a range-partitioned sort on ``order_by``."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    index = (
        _partition_offset(sorted_df, "1")
        + monotonically_increasing_id() % _ROWS_PER_PARTITION
    )
    return sorted_df.select((index + start).alias(name), "*")


def add_running_total(
    df: DataFrame, order_by: Order, value: str, name: str
) -> DataFrame:
    """Add a running total of the integer ``value``, excluding the current row. ``order_by`` must have no ties."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    offsets_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), name: _partition_offset(sorted_df, value)}
    )
    local_total = F.sum(value).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - col(value)
    return offsets_df.withColumn(name, col(name) + local_total).drop("_range")


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Order, name: str
) -> DataFrame:
    """Number the rows from 1 for each non-null ``group_col`` value. Large groups span multiple tasks."""
    numbered_df = add_row_number(df, [group_col, *order_by], "_index")
    group_offsets_df = numbered_df.groupBy(group_col).agg(
        F.min("_index").alias("_first")
    )
    joined_df = join_lookup(
        numbered_df,
        materialize(group_offsets_df),
        group_col,
        "inner",
        spread_by="_index",
    )
    return joined_df.select(*df.columns, expr("_index - _first + 1").alias(name))


def add_group_row_number_by_id(
    df: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group in integer ``id`` order.

    This variant of ``add_group_row_number`` suits wide rows, as it neither samples nor materializes them.
    A key-only pass computes the offset of each block of ids, so blocks are numbered independently.
    """
    keys = ["_block", *group_cols]
    blocks_df = df.withColumn(
        "_block", coalesce(shiftright("id", _BLOCK_BITS), lit(-(1 << 62)))
    )
    totals_df = add_running_total(
        blocks_df.groupBy(*keys).count(), [*group_cols, "_block"], "count", "_before"
    )
    group_offsets_df = materialize(
        totals_df.groupBy(*group_cols).agg(F.min("_before").alias("_first"))
    )
    block_offsets_df = materialize(
        join_lookup(totals_df, group_offsets_df, group_cols, "inner").selectExpr(
            *keys, "_before - _first AS _start"
        )
    )
    ranked_df = blocks_df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy("id"))
    )
    return join_lookup(ranked_df, block_offsets_df, keys, "inner").select(
        *df.columns, expr("_start + _rank").alias(name)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def rank_small_table(df: DataFrame, order_by: Order, name: str = "rank") -> DataFrame:
    """Rank rows from 1 in a single partition. Use only for small tables, such as a top ten or the provinces."""
    return df.select(row_number().over(Window.orderBy(*order_by)).alias(name), "*")


def top_k_overall(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows, with their ``rank``. Each task emits only its local top ``k``."""
    return rank_small_table(df.orderBy(*order_by).limit(k), order_by)
