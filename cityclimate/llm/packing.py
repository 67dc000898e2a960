"""Build padding-free training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split into power-of-two chunks given by the binary representation of its length,
longest first. Each chunk is a complete sequence, so attention never crosses documents. Sequences of
equal length form a bucket, from which a trainer samples batches with a fixed number of tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cityclimate.llm.arrays import binary_array, lengths_to_offsets
from cityclimate.llm.tasks import (
    set_default_arrow_batch_size,
    share,
    materialize_to_storage,
    slice_text_batches,
    valid_utf8_or_empty,
)
from cityclimate.llm.tokens import Encoder
from cityclimate.operators.skew import join_lookup

# A sequence id stores the position within the bucket in this many low bits, and the bucket in the high bits.
_POSITION_BITS = 48


def decompose(
    doc_lengths: np.ndarray, max_bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket of each chunk, in order. Chunks in bucket ``b`` have ``2 ** b`` tokens."""
    buckets = np.arange(max_bucket, -1, -1)
    counts = doc_lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    flat_indices = np.repeat(np.arange(counts.size), counts.ravel())
    return flat_indices // len(buckets), buckets[flat_indices % len(buckets)]


def _tokenize_and_split(
    texts: DataFrame, encoder: Encoder, end_id: int, max_bucket: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into chunks. ``place`` is the chunk's index within its partition and bucket."""
    shared_encoder = share(texts.sparkSession, encoder)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(max_bucket + 1, np.int64)
        for batch in slice_text_batches(batches):
            ids, offsets = shared_encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_index, bucket = decompose(doc_lengths, max_bucket)
            chunk_offsets = lengths_to_offsets(1 << bucket)
            running_counts = bucket_counts + np.cumsum(
                bucket[:, None] == np.arange(max_bucket + 1), axis=0
            )
            bucket_counts = running_counts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_index],
                    "doc_tokens": doc_lengths[doc_index],
                    "bucket": bucket,
                    "place": running_counts[np.arange(len(bucket)), bucket] - 1,
                    "ids": binary_array(ids, chunk_offsets),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        split_batches,
        f"doc_id {id_type}, start long, doc_tokens long, bucket long, place long, ids binary",
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into sequences of at most ``max_length`` tokens.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``bucket`` (``length`` is ``2 ** bucket``), ``place`` (contiguous
    0-based index within the bucket), a unique ``sequence_id``, and ``ids`` as little-endian unsigned
    32-bit integers. ``place`` follows input order. Only counts are shuffled, never tokens.

    A null or empty text produces the single sequence ``[end_id]``. Each input row is a separate document,
    even if its id is null or duplicated, as in an upsampled mix. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        valid_utf8_or_empty(text_col).alias("text"), col(id_col).alias("doc_id")
    )
    tokenized = _tokenize_and_split(
        texts, Encoder(tokenizer_path), end_id, max_length.bit_length() - 1
    )
    chunks = materialize_to_storage(tokenized.withColumn("task", spark_partition_id()))

    preceding_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("task")
    ) - col("count")
    partition_offsets = materialize_to_storage(
        chunks.groupBy("bucket", "task")
        .count()
        .select("bucket", "task", preceding_count.alias("earlier"))
    )
    return join_lookup(
        chunks, partition_offsets, ["bucket", "task"], "inner"
    ).selectExpr(
        "doc_id",
        "start",
        "shiftleft(1L, bucket) AS length",
        "doc_tokens",
        "bucket",
        "place + earlier AS place",
        f"shiftleft(bucket, {_POSITION_BITS}) + place + earlier AS sequence_id",
        "ids",
    )
