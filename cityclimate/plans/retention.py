"""Identify which stored folders are still required and which are obsolete.

Outputs are replaced by writing new versions, so old versions, compacted updates and scratch tables accumulate.
The executors list them and compute their sizes. Required folders are found by following lineage receipts and
commit logs from the current outputs, which reads one small metadata file per output regardless of data size.

The library deletes none of these folders. It only reports them, leaving cleanup to an authorized operator.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from cityclimate.operators.reshape import union_by_name
from cityclimate.plans import refresh, stages
from cityclimate.sources.trees import list_tree
from cityclimate.storage import files
from cityclimate.storage.scratch import get_application_folder, materialize
from cityclimate.storage.upserts import CommitLog
from cityclimate.storage.warehouse import Warehouse

SCHEMA = "path string, owner string, kind string, state string, needed boolean, files bigint, bytes bigint"

# Matches an output version or one partition of a live table update. Captures the owner, then the sequence number.
_STORED_FOLDER_PATTERN = (
    r"\A(.+?)/(?:v(\d{6,})|updates/(\d{9,})-[0-9a-f]{8}/[^/]+)(?=/)"
)
_SCRATCH_FOLDER_PATTERN = r"\A[^/]+/(?:table-[0-9a-f]{32}|rdd-\d+)(?=/)"


def _compute_folder_sizes(file_listing: DataFrame, pattern: str) -> DataFrame:
    """Total the ``files`` and ``bytes`` in each ``folder`` matching the pattern. Other files are ignored."""
    matched_files = file_listing.withColumn(
        "folder", regexp_extract("file_path", pattern, 0)
    ).filter("folder != ''")
    return matched_files.groupBy("folder").agg(
        count("*").alias("files"), F.sum("size").alias("bytes")
    )


def _trace_lineage(
    warehouse: Warehouse, outputs: Collection[str], roots: Iterable[str]
) -> set[str]:
    """Return ``roots`` and all their upstream versions. Names in a receipt resolve to the nearest enclosing warehouse."""
    visited, pending = set(), list(roots)
    while pending:
        if (folder := pending.pop()) not in visited:
            visited.add(folder)
            name, _, version = folder.rpartition("/")
            for source, source_version in (
                warehouse.receipt(name, version) or {}
            ).items():
                candidates = (
                    str(parent / source) for parent in PurePosixPath(name).parents
                )
                pending += [
                    f"{output}/{source_version}"
                    for output in candidates
                    if output in outputs
                ][:1]
    return visited


def _find_required_folders(
    warehouse: Warehouse, outputs: Collection[str], tables: Collection[str]
) -> tuple[dict, dict]:
    """Return the state of each required folder and the latest completed version or commit number of each owner."""
    latest_versions = {
        name: version
        for name in outputs
        if (version := warehouse.finished_version(name))
    }
    current = [f"{name}/{version}" for name, version in latest_versions.items()]
    latest_numbers = {
        name: int(version[1:]) for name, version in latest_versions.items()
    }
    roots = list(current)
    for name in tables:
        log = CommitLog(warehouse.spark, warehouse.folder(name))
        latest_commit = log.latest()
        latest_numbers[name] = latest_commit.number
        current += [f"{name}/{folder}" for folder in log.needed_folders(latest_commit)]
        # A table may record which versions of other outputs its next update starts from.
        references = (
            path.rpartition("/")
            for path in latest_commit.progress.values()
            if isinstance(path, str)
        )
        roots += [
            f"{output}/{version}"
            for parent, _, version in references
            for output in outputs
            if parent.endswith(f"/{output}")
        ]
    return (
        dict.fromkeys(_trace_lineage(warehouse, outputs, roots), "source")
        | dict.fromkeys(current, "current"),
        latest_numbers,
    )


def _stored_folders(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    owner, version, update = (
        f"regexp_extract(folder || '/', r'{_STORED_FOLDER_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    folders = materialize(
        _compute_folder_sizes(
            list_tree(spark, warehouse.root), _STORED_FOLDER_PATTERN
        ).selectExpr(
            "*",
            f"{owner} AS owner",
            f"if({version} = '', 'update', 'version') AS kind",
            f"bigint({version} || {update}) AS number",
        )
    )
    owners = dict(folders.groupBy("kind").agg(collect_set("owner")).collect())
    states, latest_numbers = _find_required_folders(
        warehouse, set(owners.get("version", ())), owners.get("update", ())
    )
    for join_key, value_col, value_type, mapping in (
        ("folder", "state", pa.string(), states),
        ("owner", "newest", pa.int64(), latest_numbers),
    ):
        lookup = pa.table(
            [list(mapping), list(mapping.values())],
            pa.schema({join_key: pa.string(), value_col: value_type}),
        )
        folders = folders.join(spark.createDataFrame(lookup), join_key, "left")
    state = expr(
        "coalesce(state, if(number > coalesce(newest, 0), 'unfinished', 'superseded'))"
    )
    return folders.withColumns({"state": state, "root": lit(warehouse.root)})


def _scratch_folders(warehouse: Warehouse) -> Iterable[DataFrame]:
    spark = warehouse.spark
    app_folders = stages.list_scratch_folders(warehouse)
    is_finished = all(map(warehouse.is_current, refresh.DERIVED_STAGES))
    active_folders = [
        get_application_folder(spark),
        *([] if is_finished else app_folders[-1:]),
    ]
    apps_by_root = defaultdict(set)
    for root, _, application in (folder.rpartition("/") for folder in app_folders):
        apps_by_root[root].add(application)
    for root, applications in apps_by_root.items():
        folders = _compute_folder_sizes(
            list_tree(spark, root, levels=3, within=sorted(applications)),
            _SCRATCH_FOLDER_PATTERN,
        )
        owner = substring_index("folder", "/", 1)
        state = when(
            concat(lit(f"{root}/"), owner).isin(active_folders), "in use"
        ).otherwise("superseded")
        yield folders.withColumns(
            {"owner": owner, "kind": lit("scratch"), "state": state, "root": lit(root)}
        )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """List every version, update and scratch table of a warehouse, and flag whether it is ``needed``.

    Each row has a ``path``, an ``owner`` (an output, a live table or an application), a ``kind``, totals of
    ``files`` and ``bytes``, and one of the following ``state`` values. All but ``superseded`` are needed.

    - ``current``: visible to readers and to the next update.
    - ``source``: replaced, but a current output was built from it or will start its next update from it.
    - ``unfinished``: newer than the current version; may be an in-progress write or signal a run to resume.
    - ``in use``: scratch data of this application, or of the application of an unfinished run.
    - ``superseded``: used only by jobs or readers that started before it was replaced.
    """
    if not files.exists(warehouse.spark, warehouse.root):
        return warehouse.spark.createDataFrame([], SCHEMA).limit(0)
    return union_by_name(
        [_stored_folders(warehouse), *_scratch_folders(warehouse)]
    ).selectExpr(
        "concat(root, '/', folder) AS path",
        "owner",
        "kind",
        "state",
        "state != 'superseded' AS needed",
        "files",
        "bytes",
    )
