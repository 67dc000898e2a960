"""Two-pass Bloom filtering to separate rows with a guaranteed unique hash from duplicate candidates.

Each hash maps to four bits in one 64-bit block (Putze, Sanders and Singler, 2007). The first pass sets
them in a *seen* filter and records any bit that was already set in a *duplicate* filter. Both filters
grow with the row count, so they are built in shards on the executors, from four bytes per row.

The duplicate filter is sparse. It is OR-folded until about a quarter of its bits are set, then broadcast
for the second pass. Folding never clears a bit, so there are no false negatives, and the filter can be
capped at ``max_filter_bytes`` at any scale: hitting the cap only raises the false positive rate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, bit_or, col, xxhash64

from cityclimate.llm.arrays import binary_array, run_start_mask, mix64, string_bytes
from cityclimate.llm.tasks import share, materialize_to_storage, compute_num_partitions

# Keeps the false positive rate low for roughly a hundred million rows with ten million duplicates.
MAX_FILTER_BYTES = 32 << 20

# A probe is 32 bits: the block index within its shard, followed by the bit pattern index.
_BLOCK_BITS, _PATTERN_BITS = 20, 12

_BATCHES_PER_PACK = 100
_BITS_PER_SET_BIT = 4


def _build_block_masks() -> np.ndarray:
    """Build 64-bit masks with one bit set in each 16-bit lane."""
    random_bits = mix64(np.arange(1 << _PATTERN_BITS))[:, None]
    lane_offsets = np.arange(0, 64, 16, dtype=np.uint64)
    return np.bitwise_or.reduce(
        np.uint64(1) << lane_offsets + (random_bits >> lane_offsets) % 16, axis=1
    )


_BLOCK_MASKS = _build_block_masks()


def _keep_at_most_two(values: np.ndarray) -> np.ndarray:
    """Sort the values and keep at most two of each, since further occurrences do not change the filter."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:2], sorted_values[2:][sorted_values[2:] != sorted_values[:-2]]]
    )


def _pack_probes(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's probes into one binary value per shard. A frequent hash adds at most two probes per chunk."""
    for chunk in batched(batches, _BATCHES_PER_PACK):
        hashes = np.concatenate([batch.column(0).to_numpy() for batch in chunk])
        shards, probes = np.divmod(
            _keep_at_most_two(hashes % (blocks << _PATTERN_BITS)),
            1 << _BLOCK_BITS + _PATTERN_BITS,
        )
        starts = np.flatnonzero(run_start_mask(shards))
        packs = binary_array(probes.astype(np.uint32), np.append(starts, len(probes)))
        yield pa.record_batch({"shard": shards[starts], "probes": packs})


def _build_shard(
    key: tuple[pa.Scalar, ...], packs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert one shard's probes and yield the nonzero blocks of its duplicate filter."""
    seen, duplicates = np.zeros((2, 1 << _BLOCK_BITS), np.uint64)
    for batch in packs:
        probes = _keep_at_most_two(string_bytes(batch["probes"])[0].view(np.uint32))
        while len(probes):
            # Insert one probe per block at a time so that each is checked against the bits set by earlier probes.
            is_first = run_start_mask(probes >> _PATTERN_BITS)
            block_ids = probes[is_first] >> _PATTERN_BITS
            masks = _BLOCK_MASKS[probes[is_first] % len(_BLOCK_MASKS)]
            duplicates[block_ids] |= seen[block_ids] & masks
            seen[block_ids] |= masks
            probes = probes[~is_first]
    nonzero_ids = np.flatnonzero(duplicates)
    yield pa.record_batch(
        {
            "block": (key[0].as_py() << _BLOCK_BITS) + nonzero_ids,
            "bits": duplicates[nonzero_ids].view(np.int64),
        }
    )


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def build_duplicate_filter(
    hashes: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build a Bloom filter containing every duplicated value in a column of non-null 64-bit hashes (first pass)."""
    if max_filter_bytes < 8:
        raise ValueError("a filter needs at least one block of eight bytes")
    num_blocks = _next_power_of_two(hashes.count())
    packs = hashes.mapInArrow(
        partial(_pack_probes, num_blocks), "shard long, probes binary"
    )
    shards = packs.repartition(
        compute_num_partitions(hashes.sparkSession, num_blocks, 1 << _BLOCK_BITS),
        "shard",
    ).groupBy("shard")
    duplicate_blocks = materialize_to_storage(
        shards.applyInArrow(_build_shard, "block long, bits long")
    )

    num_set_bits = duplicate_blocks.agg(F.sum(bit_count("bits"))).first()[0] or 0
    size = min(
        _next_power_of_two(num_set_bits * _BITS_PER_SET_BIT // 64),
        num_blocks,
        _next_power_of_two(max_filter_bytes // 16 + 1),
    )
    folded = (
        duplicate_blocks.groupBy((col("block") % size).alias("block"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[folded["block"].to_numpy()] = folded["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes whose bits are all set in the filter."""
    block_ids, patterns = np.divmod(
        hashes % (len(bloom_filter) << _PATTERN_BITS), len(_BLOCK_MASKS)
    )
    return bloom_filter[block_ids] & _BLOCK_MASKS[patterns] == _BLOCK_MASKS[patterns]


def might_be_duplicate(broadcast_filter: Broadcast, hashes: Column) -> Column:
    """Test each hash against a broadcast filter from ``build_duplicate_filter`` (second pass)."""

    @arrow_udf("boolean")
    def probe_filter(values: pa.Array) -> pa.Array:
        return pa.array(might_contain(broadcast_filter.value, values.to_numpy()))

    return probe_filter(hashes)


def split_duplicate_candidates(
    df: DataFrame, key: Column, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``key`` and duplicate candidates.

    Neither output is shuffled. Null keys are treated as equal.
    """
    hashes = xxhash64(key)
    is_candidate = might_be_duplicate(
        share(
            df.sparkSession, build_duplicate_filter(df.select(hashes), max_filter_bytes)
        ),
        hashes,
    )
    return df.filter(~is_candidate), df.filter(is_candidate)
