"""Versioned storage for job outputs, with one subfolder per table, export or JSON document."""

import json
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from cityclimate import schemas
from cityclimate.errors import MissingInput
from cityclimate.storage import files
from cityclimate.storage.scratch import new_scratch_path

# The stored daily table also records the coordinate sheet row that each row was matched to.
STORED_SCHEMAS = {
    name: table_schema.ddl for name, table_schema in schemas.TABLES.items()
} | {"daily": f"{schemas.DAILY.ddl}, sheet_row bigint"}

COMMIT_MARKER = "_RECEIPT"
_REPLACES_MARKER = "_REPLACES"


class Warehouse:
    """Writes and reads named outputs under a root folder, which defaults to scratch space.

    Each write goes to a new folder (``<name>/v000001`` and so on) and ends with a commit marker that
    lists its upstream versions. Readers see the latest committed version. As a result, outputs are
    replaced atomically, a failed write leaves the previous version readable, and stale outputs can
    be detected. ``plans.retention`` determines which versions can be deleted.

    A version that depends on an earlier version of the same output is incremental: it adds data and
    may replace some subfolders. ``data_folders`` lists all the folders that make up the result.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")

    def folder(self, name: str) -> str:
        """Return the folder that contains all versions of an output."""
        return f"{self.root}/{name}"

    def location(self, name: str, version: str | None = None) -> str:
        """Return a version's path. Defaults to the latest committed one, raising ``MissingInput`` if there is none."""
        return f"{self.folder(name)}/{version or self._finished(name)}"

    def data_folders(
        self, name: str, subfolders: Collection[str] | None = None
    ) -> list[str]:
        """List the folders that make up an output, optionally restricted to ``subfolders``."""
        folders, replaced = [], set()
        for version in reversed(self.lineage(name)):
            path = self.location(name, version)
            if subfolders is None and not replaced:
                folders.append(path)
            else:
                children = (
                    files.list_child_names(self.spark, path)
                    if subfolders is None
                    else subfolders
                )
                active_paths = (
                    f"{path}/{child}"
                    for child in children
                    if child[0] not in "._" and child not in replaced
                )
                folders += [
                    folder
                    for folder in active_paths
                    if subfolders is None or files.exists(self.spark, folder)
                ]
            replaced.update(self.replaced_by(name, version))
        return folders

    def replaced_by(self, name: str, version: str) -> list[str]:
        """List the subfolders of earlier versions that this version replaces."""
        return (
            files.read_json(
                self.spark, f"{self.location(name, version)}/{_REPLACES_MARKER}"
            )
            or []
        )

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], None],
        dependencies: Sequence[str] = (),
        replacing: Sequence[str] = (),
    ) -> str:
        """Call ``write_fn`` with the path of a new output version, commit that version and return its path."""
        upstream_versions = {source: self._finished(source) for source in dependencies}
        next_version = 1 + max(
            (int(version[1:]) for version in self.versions(name)), default=0
        )
        path = f"{self.folder(name)}/v{next_version:06d}"
        write_fn(path)
        if replacing:
            files.write_marker(
                self.spark, f"{path}/{_REPLACES_MARKER}", json.dumps(replacing)
            )
        files.write_marker(
            self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(upstream_versions)
        )
        return path

    def write_table(
        self,
        name: str,
        df: DataFrame,
        dependencies: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, writer.parquet, dependencies)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a committed table. Batch pipeline tables are read with their declared schema."""
        if name not in STORED_SCHEMAS:
            return self.spark.read.parquet(self.location(name))
        return self.read_folders(name, self.data_folders(name))

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Recursively read the given folders of a batch pipeline table."""
        return files.read_parquet(
            self.spark, STORED_SCHEMAS[name], folders, recursive=True
        )

    def write_document(
        self, name: str, document_df: DataFrame, dependencies: Sequence[str] = ()
    ) -> None:
        """Write a single-row DataFrame as pretty-printed JSON, preserving nulls and non-ASCII text."""
        self.publish(
            name,
            document_df.write.options(pretty=True, ignoreNullFields=False).json,
            dependencies,
        )

    def read_document(self, name: str, schema: str) -> DataFrame:
        """Read a committed JSON document, one row per file. Fields not in the schema are ignored."""
        return (
            self.spark.read.schema(schema)
            .options(multiLine=True, mode="FAILFAST")
            .json(self.location(name))
        )

    def is_current(self, name: str) -> bool:
        """Return whether an output's last write was committed and none of its dependencies has changed since."""
        versions = self.versions(name)
        upstream_versions = self.receipt(name, versions[-1]) if versions else None
        return upstream_versions is not None and all(
            source == name
            or (self.is_current(source) and self._finished(source) == version)
            for source, version in upstream_versions.items()
        )

    def lineage(self, name: str) -> list[str]:
        """List an output's latest committed version and the earlier versions it builds on, oldest first."""
        versions = [self._finished(name)]
        while (
            upstream_versions := self.receipt(name, versions[0])
        ) and name in upstream_versions:
            versions.insert(0, upstream_versions[name])
        if upstream_versions is None:
            raise MissingInput(
                f"the output {name} needs its earlier version at {self.folder(name)}/{versions[0]}"
            )
        return versions

    def versions(self, name: str) -> list[str]:
        """List all versions of an output, including uncommitted ones, oldest first."""
        children = files.list_child_names(self.spark, self.folder(name))
        return [child for child in children if re.fullmatch(r"v[0-9]+", child)]

    def receipt(self, name: str, version: str) -> dict[str, str] | None:
        """Return the upstream versions recorded in a version's commit marker, or None if it is uncommitted."""
        return files.read_json(
            self.spark, f"{self.folder(name)}/{version}/{COMMIT_MARKER}"
        )

    def finished_version(self, name: str) -> str | None:
        """Return the latest committed version, or None if there is none."""
        newest_first = reversed(self.versions(name))
        return next(
            (
                version
                for version in newest_first
                if self.receipt(name, version) is not None
            ),
            None,
        )

    def _finished(self, name: str) -> str:
        if (version := self.finished_version(name)) is None:
            raise MissingInput(
                f"the output {name} is absent or unfinished at {self.folder(name)}"
            )
        return version
