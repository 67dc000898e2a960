"""Small summary matrices of tall-and-skinny tables, for models with few parameters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_list, lit, struct

from cityclimate.errors import InvalidInput


def column_labels(entries_df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a low-cardinality column, such as month or province."""
    return [
        row[0] for row in entries_df.select(column).distinct().orderBy(column).collect()
    ]


def gram_matrix(
    entries_df: DataFrame,
    row_key: str,
    label_col: str,
    value_col: str,
    labels: list[str],
) -> np.ndarray:
    """Compute ``X.T @ X`` for a sparse matrix ``X`` in coordinate (COO) format with any number of rows.

    ``labels`` sets the column order. Each task computes a partial product, and the results are summed.
    The driver and each task need eight bytes of memory for every pair of labels.
    """
    num_cols = len(labels)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((num_cols, num_cols))
        for batch in batches:
            indices, values = batch.columns
            dense = np.zeros((len(batch), num_cols))
            dense[
                indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()
            ] = values.flatten().to_numpy()
            product += dense.T @ dense
        i, j = np.nonzero(product)
        yield pa.record_batch({"i": i, "j": j, "product": product[i, j]})

    label_idx = array_position(lit(labels).cast("array<string>"), col(label_col)) - 1
    rows_df = entries_df.groupBy(row_key).agg(
        collect_list(struct(label_idx.alias("index"), value_col)).alias("cells")
    )
    partial_df = rows_df.select("cells.index", f"cells.{value_col}").mapInArrow(
        compute_partial_gram, "i bigint, j bigint, product double"
    )
    i, j, products = (
        column.to_numpy()
        for column in partial_df.groupBy("i", "j").sum("product").toArrow().columns
    )
    if not np.isfinite(products).all():
        raise InvalidInput(f"some values of {value_col} are too large to be multiplied")
    gram = np.zeros((num_cols, num_cols))
    gram[i, j] = products
    return gram
