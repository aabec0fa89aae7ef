"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "té", "vö", "zhi", "qua", "on", "el")


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count: int, seed: object) -> str:
    """Generate ``word_count`` words of text, with 12 words per sentence and 36 per line."""
    separators = ["\n" if n % 36 == 0 else " " for n in range(1, word_count + 1)]
    punctuation = [
        "." if n % 12 == 0 or n == word_count else "" for n in range(1, word_count + 1)
    ]
    return "".join(
        map("".join, zip(words(word_count, seed), punctuation, separators))
    ).rstrip()


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace randomly chosen words in ``text`` with generated ones."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for replacement in words(num_replacements, seed):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return null, empty, blank, short and long texts, null and duplicate IDs, and a duplicate row."""
    text = generate_prose(60, "odd")
    texts = [
        None,
        "",
        " \t\n\r ",
        "One",
        "one",
        "a\0b \u00a0 🙂 İẞ\x1c",
        generate_prose(30_000, "long"),
    ]
    rows = list(enumerate([*texts, text], first_id))
    duplicate_id_rows = [
        (first_id + len(rows), generate_prose(35 + 5 * n, n)) for n in (1, 2)
    ]
    return [*rows, rows[-1], (None, text), (None, None), *duplicate_id_rows]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each with its own name as its value."""
    return rows.select("*", *(lit(name).alias(name) for name in (*names, "odd.`name")))


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    result = (rows.select(*columns) if columns else rows).toArrow()
    return Counter(zip(*(column.to_pylist() for column in result.columns)))


def read_sample_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def query_multiset(folder: Path, sql: str) -> Counter:
    """Query a sample's documents and benchmark tables in an in-process DuckDB and return a multiset."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return Counter(connection.sql(sql).fetchall())
