"""Row count metrics collected during a write, avoiding a separate job to rescan the data."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr

from cityclimate.storage.scratch import materialize


def observe_counts(df: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows matching each SQL condition, available after the write.

    Do not shuffle the result: retried tasks are counted exactly once only in a job's final stage.
    """
    metrics = Observation()
    return (
        df.observe(
            metrics,
            *(count_if(expr(sql)).alias(name) for name, sql in conditions.items())
        ),
        metrics,
    )


def materialize_with_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and return it with the number of rows matching each SQL condition."""
    observed_df, metrics = observe_counts(df, **conditions)
    return materialize(observed_df), metrics.get
