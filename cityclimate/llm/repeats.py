"""Find duplicate keys among a very large number of small entries.

Entries are packed into one binary value per field and shard, which is much cheaper to shuffle than
one row per entry. A key that repeats within a batch is a known duplicate, so only one of its entries
goes to the key's hash shard and the rest are salted evenly across shards. This prevents hot-key skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityclimate.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_start_mask,
    string_bytes,
)

# Processing a shard of this size takes about 100 MB of memory.
ENTRIES_PER_SHARD = 1_000_000


def _mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative entry per key, and all entries whose key is duplicated."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    is_representative = np.empty_like(is_first)
    is_duplicate = np.empty_like(is_first)
    is_representative[order] = is_first
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    return is_representative, is_duplicate


@dataclass(frozen=True)
class DuplicateKeyFinder:
    """Find duplicate keys. Keys are uniformly distributed hashes of NumPy dtype ``key_type``; ``fields`` are int64."""

    key_type: str
    fields: Sequence[str]
    shards: int

    @property
    def pack_schema(self) -> str:
        """The Spark schema of the batches returned by ``pack``."""
        return ", ".join(
            [
                "shard long",
                *(f"{name} binary" for name in ("key", "known", *self.fields)),
            ]
        )

    def pack(
        self, keys: np.ndarray, *values: np.ndarray, known: bool = False
    ) -> pa.RecordBatch:
        """Pack entries, given as one array per field, into one row per shard. ``known`` flags them all as duplicates.

        Shard assignment depends on an entry's position, so a retried task must pass entries in the same order.
        """
        is_representative, is_duplicate = _mark_duplicate_keys(keys)
        hashes = keys.view(np.uint64)[:: keys.itemsize // 8]
        salts = np.where(is_representative, 0, np.arange(len(keys))).astype(np.uint64)
        shard_ids = ((hashes + salts) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        unique_shards, sizes = np.unique(shard_ids, return_counts=True)
        packed_columns = [
            binary_array(column[order], lengths_to_offsets(sizes))
            for column in (keys, is_duplicate | known, *values)
        ]
        return pa.record_batch(
            [pa.array(unique_shards, pa.int64()), *packed_columns],
            ["shard", "key", "known", *self.fields],
        )

    def repeated(self, packed_entries: DataFrame) -> DataFrame:
        """Return one row per duplicate entry, with its ``key`` (truncated to the first 64 bits) and fields."""

        def find_duplicates(shard: pa.Table) -> pa.Table:
            def unpack(name: str, dtype: str) -> np.ndarray:
                return string_bytes(shard[name].combine_chunks())[0].view(dtype)

            keys = unpack("key", self.key_type)
            is_duplicate = _mark_duplicate_keys(keys)[1] | unpack("known", "bool")
            truncated_keys = keys[is_duplicate].view(np.int64)[:: keys.itemsize // 8]
            return pa.table(
                {"key": truncated_keys}
                | {name: unpack(name, "int64")[is_duplicate] for name in self.fields}
            )

        return packed_entries.groupBy("shard").applyInArrow(
            find_duplicates, ", ".join(f"{name} long" for name in ("key", *self.fields))
        )
