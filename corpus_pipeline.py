"""Convert raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the source directory. All but
the last preserve their input columns, regardless of name, and all return an empty DataFrame for
empty input. Long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from staywatch.llm.decontamination import drop_contaminated
from staywatch.llm.jaccard_join import drop_near_duplicates
from staywatch.llm.jobs import token_index
from staywatch.llm.mixing import mix_documents
from staywatch.llm.quality_rules import clean_documents
from staywatch.llm.tables import read_table, read_texts
from staywatch.sources.workspace import short_lived_tables


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents, including null and empty texts; recompute ``n_chars``.

    Rows are evaluated independently, so null ids and duplicate rows get no special handling.
    """
    return clean_documents(docs).withColumn("n_chars", char_length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, per group of exact or near duplicates.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and downsample overrepresented ones to their smoothed proportions.

    Null counts as a separate source, and duplicate rows are kept or dropped together.
    """
    return mix_documents(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token files in ascending id order, nulls last, and return an index entry per row.

    A null text encodes to just the end token. Without a ``target``, the files are written to a
    temporary directory.
    """
    return token_index(docs, target)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_texts(spark, sf_dir)
    with short_lived_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, target)
