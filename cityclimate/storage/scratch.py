"""Persist intermediate results to shared storage so that they survive executor loss.

Everything is written under the folder configured in ``spark.checkpoint.dir``. Only a
local session may omit that setting, in which case a temporary folder is used.
"""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from cityclimate.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.Lock()


def _create_local_scratch_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cityclimate-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder in shared storage, which also holds its checkpoints."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(
                files.qualify_path(spark, configured_dir) + "/"
            )
        ):
            sc.setCheckpointDir(
                configured_dir or _create_local_scratch_folder(sc.master)
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and sort order."""
    get_application_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics, so it suits wide rows and join inputs. Any partition columns must come last.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
