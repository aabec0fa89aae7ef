"""Jobs that run each operator on a full source table and return a summary row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, expr

from staywatch.llm import chat
from staywatch.llm.capture_index import build_capture_index
from staywatch.llm.decontamination import find_contamination
from staywatch.llm.jaccard_join import jaccard_join
from staywatch.llm.mixing import MixConfig, schedule_documents
from staywatch.llm.quality_classifier import fit_neighbours, score_quality
from staywatch.llm.quality_rules import apply_line_rules
from staywatch.llm.suffix_dedup import remove_repeated_spans
from staywatch.llm.tables import read_table, read_texts
from staywatch.llm.token_files import read_token_files, write_token_files
from staywatch.llm.warc import read_archives, write_archives
from staywatch.sources.workspace import new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3
HOLDOUT_CONDITION = "crc32(BINARY(STRING(doc_id))) % 5 = 0"


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's 50+ byte spans seen in an earlier document, and hash the rest."""
    return remove_repeated_spans(read_texts(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    contamination = find_contamination(
        read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality from its labelled neighbours, holding out 20% of the labels."""
    docs = read_texts(spark, source)
    model = fit_neighbours(
        docs, read_table(spark, source, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"INT(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics, lines dropped per rule, and whether it is kept."""
    docs = read_texts(spark, source).select("doc_id", "text")
    return apply_line_rules(docs).drop("text", "clean_text")


def chat_digests(turns: DataFrame, turns_per_record: int | None = None) -> DataFrame:
    """Format plain-text turns, then hash the turns and loss text parsed back from the output.

    ``turns_per_record`` only affects how the work is partitioned: each section is then formatted
    and parsed independently, and only the two texts to be hashed are aggregated per conversation.
    """
    with_parts = turns.withColumn("parts", chat.text_to_parts(col("text")))
    parsed = chat.format_conversations(
        with_parts, turns_per_record=turns_per_record
    ).select(
        "conv_id",
        "section",
        chat.parse_turns(col("formatted")).alias("turns"),
        chat.extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        (char_length("formatted") - len(chat.BEGIN)).alias("turn_chars"),
    )
    lines_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    section_expr = (
        f"struct(section IS NULL AS unnumbered, section, {lines_expr} AS lines, loss)"
    )
    conversations = parsed.groupBy("conv_id").agg(
        expr("sum(size(turns)) AS n_turns"),
        expr("sum(char_length(loss)) AS loss_chars"),
        expr(f"sum(turn_chars) + {len(chat.BEGIN)} AS formatted_chars"),
        expr(f"sort_array(collect_list({section_expr})) AS texts"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(texts.lines, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(texts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive the pages to ``target`` or a scratch directory, then read back and index them."""
    output_dir = target or new_scratch_path(spark)
    write_archives(read_texts(spark, source, "pages"), output_dir)
    return build_capture_index(read_archives(spark, output_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return jaccard_join(read_texts(spark, source))


def near_duplicate_links(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of directly similar documents."""
    return jaccard_join(read_texts(spark, source), count_links=True)


def source_schedule(
    spark: SparkSession, source: str, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's position in the source mixing schedule."""
    n_chars = "BIGINT(coalesce(char_length(text), 0)) AS n_chars"
    docs = read_table(spark, source, "documents").selectExpr(
        "doc_id", "source", n_chars, "text"
    )
    return schedule_documents(docs, mix).drop("text")


def token_index(
    docs: DataFrame, target: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files to ``target`` or a scratch directory, then read back the document index.

    The tokenizer defaults to ``TOKENIZER_FILENAME`` in the ``$TOKENIZER_DIR`` directory.
    """
    output_dir = target or new_scratch_path(docs.sparkSession)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    write_token_files(docs, output_dir, tokenizer_file)
    tokenized = read_token_files(docs.sparkSession, output_dir, as_bytes=True)
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def tokenized_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's offset and checksum."""
    return token_index(read_table(spark, source, "documents"), target)
