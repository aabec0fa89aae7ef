"""Batch and streaming readers for the raw sources, with schema validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.frames import spread
from staywatch.sources.files import Location
from staywatch.sources.footers import select_file_per_schema
from staywatch.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    schema_ddl,
)

# Approximate micro-batch size limit, so little work is lost if a stream stops during a backlog.
BATCH_BYTES = 256 * 2**30

_validated_sources: set[tuple[str, tuple[int, int, int]]] = set()


def source_path(source_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def compute_source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Return a fingerprint that changes when the files of any source in the directory change."""
    return repr(
        [Location(spark, source_path(source_dir, name)).signature() for name in SCHEMAS]
    )


def _read_validated_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Validate every file against the declared schema, then read the source with that schema.

    Without validation, a column missing from one file would be read as nulls. Validation runs Spark
    jobs, so it is cached until the file count, total size or directory modification time changes.
    """
    path = source_path(source_dir, name)
    location = Location(spark, path)
    cache_key = (path, location.signature())
    if cache_key not in _validated_sources:
        if location.is_folder():
            for file_path in select_file_per_schema(spark, path):
                conform_to_schema(
                    spark.read.option("basePath", path).parquet(file_path),
                    name,
                    file_path,
                )
        else:
            conform_to_schema(spark.read.parquet(path), name)
        _validated_sources.add(cache_key)
    return spark.read.schema(schema_ddl(name)).parquet(path)


class Sources:
    """Lazily loaded raw tables, accessed by name, e.g. ``sources["booking_log"]``."""

    def __init__(
        self, open_table: Callable[[str], DataFrame], file_sources: Iterable[str] = ()
    ):
        self._open_table = open_table
        self._scans = frozenset(file_sources)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Return sources backed by the Parquet files in a directory."""
        return cls(lambda name: _read_validated_files(spark, source_dir, name), SCHEMAS)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Return sources backed by the tables or views in a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._open_table(name), name)
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name],
            self._scans - set(overrides),
        )

    def spread(self, name: str) -> DataFrame:
        """Return a source partitioned for expensive per-row work, such as document parsing.

        Sources that are not direct file scans are returned unchanged.
        """
        return spread(self[name]) if name in self._scans else self[name]

    def verify(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate the given sources, raising one ``SchemaError`` listing all invalid columns."""
        errors = []
        for name in names:
            try:
                self[name]
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("\n".join(errors))


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Validate a source and read it as a file stream."""
    Sources.at(spark, source_dir).verify([name])
    path = source_path(source_dir, name)
    if not Location(spark, path).is_folder():
        # The file stream source rejects a single file path, so use a glob matching only that file.
        path = source_path(source_dir, f"{{{name}}}")
    return stream_files(spark, path, schema_ddl(name))


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(path)
    )
