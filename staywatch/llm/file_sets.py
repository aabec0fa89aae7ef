"""Directories of binary files written directly by tasks and committed through a manifest.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
one attempt per task as the manifest, and readers open only the files it lists. A lost executor or
a speculative task can therefore leave orphaned files, but never missing or duplicate data.

The directory can be on any file system that both Spark and PyArrow can access.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from staywatch.llm.tables import shuffle_partitions
from staywatch.sources.files import Location
from staywatch.sources.workspace import distribute_package


@dataclass(frozen=True)
class FileSet:
    """A directory identified by its fully qualified URI. Safe to serialize to executors."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> FileSet:
        distribute_package(spark)
        return cls(Location(spark, str(directory)).qualified().rstrip("/"))

    @classmethod
    def new(cls, spark: SparkSession, directory: str) -> FileSet:
        """Open a directory for writing. Never overwrites: fails if a manifest already exists."""
        if Location(spark, manifest_path(directory)).exists():
            raise FileExistsError(f"{directory} has been written before")
        return cls.at(spark, directory)

    def create(self, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
        """Open an output file from within a task. Names sort by partition, then by file index."""
        partition_id = TaskContext.get().partitionId()
        name = (
            f"part-{partition_id:08d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"
        )
        fs, directory = FileSystem.from_uri(self.uri)
        fs.create_dir(directory)
        return name, fs.open_output_stream(
            f"{directory}/{name}", None, buffer_size=2**20
        )

    def read(self, name: str, offset: int, length: int) -> bytes:
        fs, directory = FileSystem.from_uri(self.uri)
        with fs.open_input_file(f"{directory}/{name}") as file:
            content = file.read_at(length, offset)
        if len(content) != length:
            raise ValueError(f"{name} ends before byte {offset + length}")
        return content


def manifest_path(directory: str) -> str:
    """Return the path of the Parquet manifest of ``file``, ``offset`` and ``length`` rows."""
    return f"{str(directory).rstrip('/')}/manifest"


def read_manifest_splits(spark: SparkSession, directory: str) -> DataFrame:
    """Read and repartition the manifest: its rows are tiny, but each covers megabytes of data."""
    manifest = spark.read.parquet(manifest_path(directory))
    return manifest.repartition(
        max(1, min(manifest.count(), shuffle_partitions(spark)))
    )
