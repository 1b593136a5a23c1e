"""Manage the shared folder where jobs store intermediate results so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from casetally.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    In local mode, fall back to a temporary folder that is deleted when the process exits.
    On a cluster the setting is required, because executors do not share a local filesystem.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            filesystem.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="casetally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder, for jobs with no output folder."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    _owned_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a :func:`new_scratch_path` folder owned by this process, or raise ``ValueError``."""
    if folder not in _owned_folders:
        raise ValueError(f"{folder} was not made by this run")
    filesystem.remove_folder(spark, folder)
    _owned_folders.remove(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
