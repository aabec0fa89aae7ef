"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory under ``<root>/<table>/parts``. It becomes visible only when a
numbered manifest under ``<root>/<table>/manifests`` lists it, so a failed write leaves the
previous version readable. Nothing is overwritten or deleted.

Concurrent writes to a table are safe between threads of one application. Across applications, they
are safe only on file systems where rename is atomic and never overwrites, such as HDFS.
"""

from __future__ import annotations

import functools
import hashlib
import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staywatch.operators.joins import lookup_join
from staywatch.operators.ranking import top_n_per_key
from staywatch.sources.files import Location
from staywatch.sources.workspace import get_checkpoint_folder

# Exceeding this number of parts triggers compaction of a table's newer parts.
MAX_PARTS = 32

_publish_lock = threading.Lock()


class Manifest(NamedTuple):
    """Metadata for one committed version of a table or model."""

    # Directory names, oldest first. With a key, rows in later parts replace earlier matching rows.
    parts: list[str]
    schema: dict | None = None
    key: Sequence[str] = ()
    # Writer-defined commit metadata, such as the inputs or the last streaming batch.
    notes: dict | None = None
    version: int = 0


class TableStore:
    """Versioned storage for tables and models under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_source(
        cls, spark: SparkSession, source: str, target: str | None
    ) -> TableStore:
        """Return the store at ``target``, or a per-source default in the checkpoint directory."""
        source_hash = hashlib.sha256(str(source).rstrip("/").encode()).hexdigest()[:16]
        return cls(
            spark, target or f"{get_checkpoint_folder(spark)}/tables-{source_hash}"
        )

    @classmethod
    def for_run(cls, spark: SparkSession, target: str | None) -> TableStore:
        """Return the store at ``target``, or a new, empty store in the checkpoint directory."""
        return cls(
            spark, target or f"{get_checkpoint_folder(spark)}/run-{uuid.uuid4().hex}"
        )

    def manifest(self, name: str) -> Manifest | None:
        """Return the latest manifest, or None if nothing has been committed."""
        path = Location(self.spark, f"{self.root}/{name}/manifests/*.json").last_match()
        return (
            Manifest(**json.loads(Location(self.spark, path).read_text()))
            if path
            else None
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(name, self.require(name))

    def require(self, name: str) -> Manifest:
        """Return the latest manifest, raising ``FileNotFoundError`` if there is none."""
        manifest = self.manifest(name)
        if manifest is None:
            raise FileNotFoundError(f"{name} has not been stored in {self.root}")
        return manifest

    def replace(self, name: str, rows: DataFrame, **notes) -> DataFrame:
        """Replace the table contents with ``rows`` and return the committed snapshot."""
        new_manifest = Manifest(
            [self._write_part(name, rows)], rows.schema.jsonValue(), notes=notes
        )
        return self._rows(name, self.publish(name, lambda _: new_manifest))

    def append(self, name: str, rows: DataFrame, **notes) -> None:
        """Append rows, creating the table if it does not exist."""
        self.upsert(name, rows, [], **notes)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str], **notes) -> None:
        """Upsert ``rows`` by ``key``. The input must be unique on ``key``.

        Only the given rows are written; parts are merged on read.
        """
        part = self._write_part(name, rows)

        def add_part(current: Manifest) -> Manifest:
            table_schema = (
                StructType.fromJson(current.schema) if current.schema else rows.schema
            )
            if table_schema.simpleString() != rows.schema.simpleString():
                raise ValueError(f"{name} is stored as {table_schema.simpleString()}")
            if len(current.parts) > 1 and current.key != list(key):
                raise ValueError(
                    f"the parts of {name} are combined by key {current.key}"
                )
            return Manifest(
                [*current.parts, part], table_schema.jsonValue(), list(key), notes
            )

        new_manifest = self.publish(name, add_part)
        if len(new_manifest.parts) > MAX_PARTS:
            self._merge(
                name, new_manifest, self._first_outgrown(name, new_manifest.parts)
            )

    def compact(self, name: str) -> None:
        """Compact the table into one part, a plain Parquet directory that any tool can read."""
        self._merge(name, self.require(name), 0)

    def sql(self, text: str, tables: Sequence[str]) -> DataFrame:
        """Register the given stored tables as temp views and run a SQL query."""
        for name in tables:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(text)

    def path(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/parts/{part}"

    def superseded(self, name: str) -> list[str]:
        """List directories from old versions and uncommitted writes, for retention cleanup."""
        active_parts = self.require(name).parts
        part_dirs = Location(self.spark, self.path(name, "*")).matches()
        return [
            part_dir
            for part_dir in part_dirs
            if posixpath.basename(part_dir) not in active_parts
        ]

    def publish(self, name: str, update_fn: Callable[[Manifest], Manifest]) -> Manifest:
        """Apply ``update_fn`` to the latest manifest and commit it, retrying on write conflicts."""
        with _publish_lock:
            while True:
                current = self.manifest(name) or Manifest([])
                new_manifest = update_fn(current)._replace(version=current.version + 1)
                path = f"{self.root}/{name}/manifests/{new_manifest.version:012d}.json"
                if Location(self.spark, path).create_text(
                    json.dumps(new_manifest._asdict())
                ):
                    return new_manifest

    def _first_outgrown(self, name: str, parts: Sequence[str]) -> int:
        """Return the index of the oldest part that is no larger than all later parts combined.

        Compacting from there limits write amplification: a large table is rewritten only after it
        has doubled in size. Falls back to the second-to-last part if none qualifies.
        """
        sizes = [
            Location(self.spark, self.path(name, part)).signature()[1] for part in parts
        ]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(parts) - 2)

    def _merge(self, name: str, old: Manifest, start_index: int) -> None:
        """Compact parts from ``start_index`` onward, unless a concurrent writer replaced any."""
        part = self._write_part(
            name, self._rows(name, old._replace(parts=old.parts[start_index:]))
        )

        def swap_parts(current: Manifest) -> Manifest:
            existing_parts = current.parts[: len(old.parts)]
            added_parts = current.parts[len(old.parts) :]
            compacted_parts = [*existing_parts[:start_index], part, *added_parts]
            return (
                current._replace(parts=compacted_parts)
                if existing_parts == old.parts
                else current
            )

        self.publish(name, swap_parts)

    def _write_part(self, name: str, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(self.path(name, part))
        return part

    def _rows(self, name: str, manifest: Manifest) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        base_path, *update_paths = (self.path(name, part) for part in manifest.parts)
        if not manifest.key or not update_paths:
            return reader.parquet(base_path, *update_paths)
        update_dfs = (
            reader.parquet(path).withColumn("_age", lit(age))
            for age, path in enumerate(reversed(update_paths))
        )
        latest_df = top_n_per_key(
            functools.reduce(DataFrame.union, update_dfs), manifest.key, ["_age"]
        )
        return _upsert_rows(
            reader.parquet(base_path), latest_df.drop("_age"), manifest.key
        )


def _upsert_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    if key:
        old = lookup_join(old, new.select(*key), key, how="left_anti", nulls_match=True)
    return old.unionByName(new)
