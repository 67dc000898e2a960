"""Tests for output retention. Cleanup is simulated by copying the output directory without its obsolete paths."""

import shutil
from pathlib import Path

import pytest

from cityclimate.cli import main
from cityclimate.incremental import queries
from cityclimate.plans.retention import build_inventory
from cityclimate.storage import files
from cityclimate.storage.upserts import UpsertTable
from cityclimate.storage.warehouse import Warehouse
from tests.support import to_sorted_tuples, write_tree


def copy_tree_excluding(excluded_paths: set[str], source: Path, target: Path) -> str:
    def get_ignored_names(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in excluded_paths]

    return str(shutil.copytree(source, target, ignore=get_ignored_names))


def test_inventory_assigns_retention_state_to_each_directory(spark, tmp_path, capsys):
    root = tmp_path / "out"
    table_dir = f"table-{'0' * 32}"
    warehouse = Warehouse(spark, str(root))
    nested_warehouse = Warehouse(spark, str(root / "inner"))

    def publish(
        target: Warehouse,
        name: str,
        *sources: str,
        note: str = "data",
        text: str = "12345",
    ) -> str:
        return target.publish(
            name,
            lambda path: files.write_marker(spark, f"{path}/{note}", text),
            sources,
        )

    for application in ("ended", "stopped"):
        write_tree(
            tmp_path / "scratch" / application,
            {f"{table_dir}/a": b"123", "rdd-4/a": b"1", "output-1/a": b""},
        )
        publish(
            warehouse,
            "run",
            note="scratch.txt",
            text=str(tmp_path / "scratch" / application),
        )
    for name, *sources in (
        ["a"],
        ["a"],
        ["deep/b", "a"],
        ["c", "deep/b"],
        ["deep/b"],
        ["a"],
    ):
        publish(nested_warehouse, name, *sources)
    write_tree(root, {"inner/c/v000002/data": b"1", "notes/own.txt": b"1"})
    live_table = UpsertTable(spark, warehouse.folder("live"), "key int", ["key"], "key")
    live_table.apply(
        spark.sql("SELECT explode(array(1, 2)) AS key"),
        progress={"lookup": publish(warehouse, "lookup")},
    )
    publish(warehouse, "lookup")
    live_table.apply(spark.sql("SELECT 1 AS key"), "last")
    live_table.compact(["1"])

    inventory_df = build_inventory(warehouse).selectExpr(
        f"regexp_replace(path, '{tmp_path}/|-[0-9a-f]{{8,}}', '')", "state"
    )
    assert dict(to_sorted_tuples(inventory_df)) == {
        "out/run/v000001": "superseded",
        "out/run/v000002": "current",
        "out/inner/a/v000001": "superseded",
        "out/inner/a/v000002": "source",
        "out/inner/a/v000003": "current",
        "out/inner/deep/b/v000001": "source",
        "out/inner/deep/b/v000002": "current",
        "out/inner/c/v000001": "current",
        "out/inner/c/v000002": "unfinished",
        "out/lookup/v000001": "source",
        "out/lookup/v000002": "current",
        "out/live/updates/000000001/_part=1": "superseded",
        "out/live/updates/000000001/_part=2": "current",
        "out/live/updates/000000002/_part=1": "current",
        "out/live/updates/000000003/_part=1": "current",
        "scratch/ended/table": "superseded",
        "scratch/ended/rdd-4": "superseded",
        "scratch/stopped/table": "in use",
        "scratch/stopped/rdd-4": "in use",
    }
    assert main(["leftovers", "--output", str(root)]) == 0
    obsolete_paths = set(capsys.readouterr().out.splitlines())
    assert len(obsolete_paths) == 5 and all(
        Path(path).is_dir() for path in obsolete_paths
    )
    cleaned_table = UpsertTable(
        spark,
        f"{copy_tree_excluding(obsolete_paths, root, tmp_path / 'tidy')}/live",
        "key int",
        ["key"],
        "key",
    )
    assert to_sorted_tuples(cleaned_table.read()) == [(1,), (2,)] and to_sorted_tuples(
        cleaned_table.written_by("last")
    ) == [(1,)]


@pytest.mark.parametrize("name", ["absent", ""])
def test_inventory_is_empty_for_missing_or_empty_directory(spark, tmp_path, name):
    assert build_inventory(Warehouse(spark, str(tmp_path / name))).collect() == []
