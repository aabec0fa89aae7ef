"""Stage intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.files import Location

StagingFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.RLock()
_scratch_folders: dict[str, str] = {}
_apps_with_package: set[str] = set()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="staywatch-"))
        folder = context.getCheckpointDir()
    return f"{folder.rstrip('/')}/staywatch"


def _get_scratch_folder(spark: SparkSession) -> str:
    with _lock:
        parent = get_checkpoint_folder(spark)
        if parent not in _scratch_folders:
            _scratch_folders[parent] = Location(spark, parent).create_temporary_folder(
                "scratch"
            )
        return _scratch_folders[parent]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage. Data written there is kept until the application ends."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives Spark
    size statistics for choosing a join strategy. If given, ``path`` must not exist yet. By
    default, the table is kept until the application ends.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged_and_freed(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` with ``staged`` and delete the query's shuffle files immediately.

    Spark otherwise keeps them until garbage collection, so a multi-step job would need disk space
    for all steps combined rather than just the largest.
    """
    conf = rows.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(rows, path)
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[StagingFn]:
    """Yield a ``staged_and_freed`` wrapper whose tables are deleted when the context exits."""
    with Location(spark, _get_scratch_folder(spark)).temporary_folder(
        "steps"
    ) as folder:
        yield lambda rows: staged_and_freed(rows, f"{folder}/{uuid.uuid4().hex}")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if (
            spark.sparkContext.applicationId in _apps_with_package
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        location = Location(spark, f"{new_scratch_path(spark)}.zip")
        location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(location.qualified())
        _apps_with_package.add(spark.sparkContext.applicationId)
