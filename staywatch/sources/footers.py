"""List the files of a Parquet source and inspect their footer schemas without reading any rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``uri``, ``length`` and ``modified`` time of each input file."""
    files = spark.read.format("binaryFile").load(path)
    modified_expr = "unix_micros(modificationTime) AS modified"
    return files.selectExpr(
        "path", "_metadata.file_path AS uri", "length", modified_expr
    )


def select_file_per_schema(spark: SparkSession, path: str) -> list[str]:
    """Return one file path per distinct schema, reading all footers on the executors.

    Files that PyArrow cannot open, e.g. on a file system only Spark supports, are all returned.
    """

    def read_schema_key(uri: str) -> str:
        try:
            fs, file_path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            schema = pq.read_schema(file_path, filesystem=fs)
        except (OSError, pa.ArrowException):
            return uri
        return repr([(field.name, str(field.type)) for field in schema])

    @arrow_udf("string")
    def schema_key_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_schema_key, uris.to_pylist()), pa.string())

    sample_files = (
        list_files(spark, path)
        .groupBy(schema_key_udf("uri"))
        .agg(F.min("path").alias("path"))
    )
    return sorted(row.path for row in sample_files.collect())
