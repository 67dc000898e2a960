"""Join and partitioning utilities for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cityclimate.operators.reshape import unique_column_name

# A key with more rows than this is hot and worth salting across multiple tasks.
HOT_KEY_ROWS = 20_000

# Maximum number of hot keys inlined in a query plan.
MAX_HOT_KEYS = 1_000

# Use more salt buckets than tasks so that hash partitioning distributes a hot key evenly.
SALTS_PER_TASK = 4

# Target input size for a task that sorts raw rows, which expand to about 30 times their size on disk.
SORTED_SCAN_BYTES = 8 << 20


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return up to ``MAX_HOT_KEYS`` of the most frequent ``key`` values with more than ``min_rows`` rows.

    This scans the key column once. The result only affects partitioning, never which rows are kept.
    """
    counts_df = (
        df.groupBy(key).count().filter(f"count > {min_rows} AND {key} IS NOT NULL")
    )
    return [
        row[key]
        for row in counts_df.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).collect()
    ]


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files or other sources that ``df`` reads, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def configure_splits_for_sort(df: DataFrame) -> None:
    """Configure enough input partitions for ``df`` that each can be sorted without spilling.

    Spark plans file splits at execution time from a session setting, so the raised value is not restored.
    The setting is left unchanged if the current parallelism already gives small enough partitions.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    num_partitions = estimate_source_bytes(df) // SORTED_SCAN_BYTES + 1
    if num_partitions > int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(conf_key, str(num_partitions))


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the total size of a lookup's sources is within the session's broadcast threshold.

    A lookup that only filters, aggregates or labels its sources is no larger than they are. Source sizes
    are known from the files, whereas the optimizer estimates a join's size as the product of its inputs.
    """
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(lookup) <= threshold


class SaltedJoiner:
    """Runs joins that salt hot keys across all tasks and replicate only the matching right-side rows.

    Hot values of ``keys`` are detected once in ``df`` and reused for any number of joins.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._width = len(keys)
        self._hot = find_hot_keys(df.select(xxhash64(*keys).alias("key")), "key")
        self._pieces = SALTS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: str,
    ) -> DataFrame:
        """Join with a salt from the high-cardinality ``spread_by``. ``on`` must start with the joiner's ``keys``."""
        if not self._hot:
            return left_df.join(right_df, list(on), how)
        # Hot keys outside the top MAX_HOT_KEYS have a smaller share of the rows, so they need fewer salts.
        default_salts = (
            -(-self._pieces // MAX_HOT_KEYS) if len(self._hot) == MAX_HOT_KEYS else 1
        )
        is_hot = xxhash64(*on[: self._width]).isin(self._hot)
        num_salts = when(is_hot, self._pieces).otherwise(default_salts).cast("bigint")
        salt_col = unique_column_name(left_df, "_salt")
        salted_df = left_df.withColumn(salt_col, pmod(xxhash64(spread_by), num_salts))
        replicated_df = right_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup of any size; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    A small lookup is broadcast and a large one is shuffled. If the lookup is derived from large
    tables, ``materialize`` it first so that the join strategy is based on its own size.

    If ``df`` has not been aggregated by the join key, set ``spread_by`` to a high-cardinality
    column. Its hash is used to salt hot keys across all tasks, and only the lookup rows for
    those keys are replicated.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    if spread_by is None:
        return df.join(lookup, join_keys, how)
    return SaltedJoiner(df, *join_keys).join(df, lookup, join_keys, how, spread_by)
