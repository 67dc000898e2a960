"""A partitioned Parquet table maintained by incremental, atomic, idempotent upserts."""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import estimate_source_bytes
from cityclimate.storage import files

# A partition is compacted once its data is spread across this many updates.
COMPACT_AFTER = 20

# Target bucket size. A hash-partitioned table adds buckets to stay below it, up to MAX_BUCKETS.
BUCKET_BYTES = 32 << 20
FIRST_BUCKETS, MAX_BUCKETS = 8, 32_768

# Placeholder for the current bucket count in a partition expression.
_BUCKET_COUNT_PLACEHOLDER = "{buckets}"

# Partition expression for an unpartitioned table.
_SINGLE_PARTITION_EXPR = "0"

# Separates the base partition name from the sub-partition number.
_SPLIT_SEPARATOR = "__"

# Optional transform that repartitions stored rows or filters out whole keys before deduplication.
# It can save the deduplication step a shuffle of its own.
PrepareFn = Callable[[DataFrame], DataFrame] | None


def build_bucket_expr(expression: str) -> str:
    """Build a partition expression that hashes ``expression`` into buckets, whose count grows with the table."""
    return f"pmod(xxhash64({expression}), {_BUCKET_COUNT_PLACEHOLDER})"


def _compute_bucket_count(size: int) -> int:
    return 1 << (size // BUCKET_BYTES).bit_length()


def _get_base_partition(part: str) -> str:
    return part.partition(_SPLIT_SEPARATOR)[0]


def _get_partition_paths(partitions: Mapping[str, list[str]]) -> list[str]:
    return [
        f"{folder}/_part={part}"
        for part, folders in partitions.items()
        for folder in folders
    ]


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table after an update, listing each partition's folders, oldest first.

    ``written`` is the number of bytes written since the last full compaction. Only a full
    compaction changes the number of ``buckets`` or of ``splits`` (sub-partitions per partition).
    """

    number: int = 0
    label: str | None = None
    folder: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    # Commit files that omit this field belong to tables that have always had 32 buckets.
    buckets: int = 32
    written: int = 0
    splits: int = 1

    @property
    def own_parts(self) -> dict[str, list[str]]:
        """The subset of ``parts`` written by this commit."""
        return {
            part: [self.folder]
            for part, folders in self.parts.items()
            if self.folder in folders
        }


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table at ``root``."""

    spark: SparkSession
    root: str

    def add(self, commit: Commit) -> None:
        """Append a commit to the log, making its update visible to readers."""
        if commit.label is not None:
            files.write_marker(
                self.spark, f"{self.root}/labels/{commit.label}", str(commit.number)
            )
        files.write_marker(
            self.spark,
            f"{self.root}/commits/{commit.number}",
            json.dumps(asdict(commit)),
        )

    def numbered(self, commit_number: int) -> Commit | None:
        """Return the commit with this number, or None if its file is missing or incomplete."""
        metadata = files.read_json(self.spark, f"{self.root}/commits/{commit_number}")
        return None if metadata is None else Commit(**metadata)

    def labelled(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if that update has not been committed."""
        commit = self.numbered(
            files.read_json(self.spark, f"{self.root}/labels/{label}") or 0
        )
        return commit if commit and commit.label == label else None

    def latest(self) -> Commit:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        latest, step = Commit(buckets=FIRST_BUCKETS), 1
        while step:
            candidate = self.numbered(latest.number + step)
            latest, step = (candidate, 2 * step) if candidate else (latest, step // 2)
        return latest

    def needed_folders(self, commit: Commit) -> list[str]:
        """Return the folders of a snapshot and of its last labelled update, from which a job may still resume."""
        history = (
            self.numbered(commit_number)
            for commit_number in range(commit.number, 0, -1)
        )
        last_labelled = next(
            (entry for entry in history if entry.label is not None), Commit()
        )
        return _get_partition_paths(commit.parts) + _get_partition_paths(
            last_labelled.own_parts
        )


class UpsertTable:
    """A single-writer, merge-on-read table in which the latest update of a key replaces its older rows.

    An update writes only the affected keys to a new folder and becomes visible once its commit file
    exists. Existing data is never modified or deleted, so an interrupted update leaves the table
    unchanged. An update whose label is already committed is skipped.

    ``partition`` is either a SQL expression over the keys that yields plain folder names, such as
    months, or ``build_bucket_expr`` of some keys. An update reads and compacts only the affected
    partitions. Each key should have few rows. Without ``keys`` the table is append-only, but compaction
    retains only what ``still_needed`` returns. If ``partition`` is also omitted, appends need no shuffle.

    Monthly partitions grow with the number of cities. If ``split_by`` names a key such as the city, all
    partitions are sub-partitioned by its hash once their average size exceeds ``BUCKET_BYTES``, so that
    updating a few cities still scans little data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: str = _SINGLE_PARTITION_EXPR,
        still_needed: Callable[[DataFrame], DataFrame] = lambda df: df,
        split_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.log = CommitLog(spark, root)
        self._partition = partition
        self._still_needed = still_needed
        self._split_by = split_by

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self.log.labelled(label) is not None

    def progress(self) -> dict:
        """Return the progress metadata recorded by committed updates."""
        return self.log.latest().progress

    def apply(
        self,
        df: DataFrame,
        label: str | None = None,
        clearing: DataFrame | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Upsert ``df`` and delete any other keys listed in ``clearing``, at most once per ``label``.

        ``progress`` holds a few JSON values, which are recorded in the same commit.
        """
        if label is not None and self.has(label):
            return
        latest = self.log.latest()
        if self._is_outgrown(latest):
            self.compact()
        elif fragmented := [
            part
            for part, folders in latest.parts.items()
            if len(folders) >= COMPACT_AFTER
        ]:
            self.compact(fragmented)
        changes_df = df.select(*self.columns, lit(False).alias("_cleared"))
        if clearing is not None:
            changes_df = union_by_name(
                [changes_df, clearing.select(*self.keys, lit(True).alias("_cleared"))]
            )
        self._commit(changes_df, label, progress=progress)

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written by a committed update, including any that have since been superseded."""
        return self._current(self.log.labelled(label).own_parts)

    def read(
        self, matching: DataFrame | None = None, prepare: PrepareFn = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in the materialized DataFrame ``matching``."""
        partitions = (
            self.log.latest().parts if matching is None else self._touched(matching)
        )
        return self._current(partitions, matching, prepare)

    def read_around(self, df: DataFrame, prepare: PrepareFn = None) -> DataFrame:
        """Read the current rows of every partition that the materialized DataFrame ``df`` maps to."""
        return self._current(self._touched(df), prepare=prepare)

    def read_partitions(
        self, partitions: Collection[str], prepare: PrepareFn = None
    ) -> DataFrame:
        """Read the current rows of the named partitions."""
        return self._current(self._named(partitions), prepare=prepare)

    def stored_keys(self) -> DataFrame:
        """Read the keys of all stored rows, including superseded and deleted ones, without a shuffle."""
        return self._stored(self.log.latest().parts).select(*self.keys)

    def compact(self, partitions: Collection[str] | None = None) -> list[str]:
        """Compact the given partitions (all by default) and return the folders a retention job may then delete.

        A full compaction also scales the bucket or sub-partition count to the table's size.
        """
        latest = self.log.latest()
        target_partitions = (
            latest.parts if partitions is None else self._named(partitions)
        )
        current_df = self._current(target_partitions)
        resized = (
            self._resized(latest, estimate_source_bytes(current_df))
            if partitions is None
            else None
        )
        retained_df = self._still_needed(current_df).select(
            *self.columns, lit(False).alias("_cleared")
        )
        self._commit(retained_df, replacing=target_partitions, resized=resized)
        return self._paths(target_partitions)

    def _is_outgrown(self, commit: Commit) -> bool:
        if _BUCKET_COUNT_PLACEHOLDER in self._partition:
            return (
                commit.buckets < MAX_BUCKETS
                and commit.written > commit.buckets * BUCKET_BYTES
            )
        total_splits = len(set(map(_get_base_partition, commit.parts))) * commit.splits
        return (
            self._split_by is not None
            and 0 < 2 * total_splits <= MAX_BUCKETS
            and commit.written > total_splits * BUCKET_BYTES
        )

    def _resized(self, commit: Commit, size: int) -> Commit:
        if _BUCKET_COUNT_PLACEHOLDER in self._partition:
            return replace(
                commit,
                buckets=max(
                    commit.buckets, min(_compute_bucket_count(size), MAX_BUCKETS)
                ),
            )
        if self._split_by is None or not commit.parts:
            return commit
        num_partitions = len(set(map(_get_base_partition, commit.parts)))
        return replace(
            commit,
            splits=max(
                commit.splits,
                min(
                    _compute_bucket_count(size // num_partitions),
                    MAX_BUCKETS // num_partitions,
                ),
            ),
        )

    def _part(self, commit: Commit) -> Column:
        expr = f"coalesce(string({self._partition.replace(_BUCKET_COUNT_PLACEHOLDER, str(commit.buckets))}), 'none')"
        if commit.splits > 1:
            expr += f" || '{_SPLIT_SEPARATOR}' || pmod(xxhash64({self._split_by}), {commit.splits})"
        return F.expr(f"{expr} AS _part")

    def _named(self, names: Collection[str]) -> dict[str, list[str]]:
        partitions = self.log.latest().parts
        return {
            part: folders
            for part, folders in partitions.items()
            if part in names or _get_base_partition(part) in names
        }

    def _touched(self, df: DataFrame) -> dict[str, list[str]]:
        return self._named(
            {
                row[0]
                for row in df.select(self._part(self.log.latest())).distinct().collect()
            }
        )

    def _paths(self, partitions: Mapping[str, list[str]]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in _get_partition_paths(partitions)]

    def _stored(self, partitions: Mapping[str, list[str]]) -> DataFrame:
        return files.read_parquet(
            self.spark,
            f"{self.schema}, _cleared boolean, _update int",
            self._paths(partitions),
        )

    def _current(
        self,
        partitions: Mapping[str, list[str]],
        matching: DataFrame | None = None,
        prepare: PrepareFn = None,
    ) -> DataFrame:
        df = self._stored(partitions)
        if prepare is not None:
            df = prepare(df)
        if matching is not None:
            df = df.join(matching.select(*self.keys), self.keys, "left_semi")
        if self.keys and any(len(folders) > 1 for folders in partitions.values()):
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_update"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.filter("NOT _cleared").select(*self.columns)

    def _commit(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: Collection[str] = (),
        progress: Mapping | None = None,
        resized: Commit | None = None,
    ) -> None:
        parent = resized or self.log.latest()
        commit_number = parent.number + 1
        folder = f"updates/{commit_number:09d}-{uuid.uuid4().hex[:8]}"
        output_df = df.select(
            "*", lit(commit_number).alias("_update"), self._part(parent)
        )
        if self.keys or self._partition != _SINGLE_PARTITION_EXPR:
            output_df.hint("rebalance", "_part").write.partitionBy("_part").parquet(
                f"{self.root}/{folder}"
            )
        else:
            output_df.drop("_part").write.parquet(
                f"{self.root}/{folder}/_part={_SINGLE_PARTITION_EXPR}"
            )
        partitions = {
            part: folders
            for part, folders in parent.parts.items()
            if part not in replacing
        }
        for name in files.list_child_names(self.spark, f"{self.root}/{folder}"):
            if (part := name.removeprefix("_part=")) != name:
                partitions[part] = [*partitions.get(part, []), folder]
        bytes_written = (
            0
            if resized
            else parent.written
            + files.get_folder_size(self.spark, f"{self.root}/{folder}")
        )
        progress = {**parent.progress, **(progress or {})}
        self.log.add(
            Commit(
                commit_number,
                label,
                folder,
                partitions,
                progress,
                parent.buckets,
                bytes_written,
                parent.splits,
            )
        )
