import re
from collections import Counter

from staywatch.llm import jobs
from staywatch.llm.quality_rules import clean_documents, apply_line_rules
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    to_multiset,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(spark):
    phrase = generate_prose(9, "run")
    texts = [
        f"{phrase} {generate_prose(42, 1)} {phrase}",
        f"{phrase} {generate_prose(41, 1)} {phrase}",
        phrase,
        "ha " * 8,
        "ha " * 9,
        "a\na\n\n \n \nb\r\nb\na",
        "<b>#1</b> & 100% *$5* |",
        generate_prose(19, 2),
        generate_prose(20, 2),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result_df = apply_line_rules(
        with_conflicting_columns(documents(spark, rows), "KEPT", "n_words", "whole")
    )
    assert to_multiset(result_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in rows
    )
    assert set(to_multiset(result_df.filter("base_failed"), "kept", "whole")) == {
        (False, "whole")
    }


def test_failing_lines_are_removed_and_counted(spark):
    body = generate_prose(200, 3)
    duplicate_line = generate_prose(10, 4)
    # Synthetic web page.
    page_lines = [
        "Home | Rooms | Offers | Contact us",
        "Skip to content",
        body,
        "",
        duplicate_line,
        "Buy### now$$$ and%%% save*** a&&& lot###",
        "Photo gallery",
        "Yes.",
        duplicate_line,
        "© Example Hotels. All Rights Reserved.",
    ]
    [row] = apply_line_rules(documents(spark, [(1, "\n".join(page_lines))])).collect()
    assert row.clean_text == "\n".join([body, "", duplicate_line, "Yes."])
    assert (
        row.n_navigation_lines,
        row.n_punctuation_lines,
        row.n_boilerplate_lines,
    ) == (2, 2, 2)
    assert row.kept and row.lost_chars == row.word_chars - len(
        "".join(row.clean_text.split())
    )


def test_requires_terminal_punctuation_regardless_of_line_length(spark):
    body = generate_prose(1000, 8)
    unpunctuated_lines = [
        " ".join(generate_prose(count, count).replace(".", "").split())
        for count in (3, 4, 56, 400)
    ]
    docs = documents(spark, enumerate(f"{body}\n{line}" for line in unpunctuated_lines))
    assert to_multiset(apply_line_rules(docs), "clean_text", "n_punctuation_lines") == {
        (body, 1): 4
    }


def test_removes_licence_statements_but_keeps_prose_about_licences(spark):
    # Synthetic lines.
    body = f"{generate_prose(200, 9)}\nThe hotel lost its licence.\nThe bar is licensed under a new law."
    statements = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the terms of the Example 1.1 Licence.",
        "Dual-licensed under MIT or Apache-2.0.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ]
    docs = documents(spark, enumerate(f"{body}\n{line}" for line in statements))
    assert to_multiset(apply_line_rules(docs), "clean_text", "n_boilerplate_lines") == {
        (body, 1): 7
    }


def test_drops_heavily_filtered_documents_and_preserves_clean_documents(spark):
    spam = generate_prose(60, 5).replace(" ", "### ")
    rows = [
        (1, f"{generate_prose(30, 6)}\n{spam}"),
        (2, f"{spam}\n{generate_prose(300, 6)}"),
        (3, spam),
        (None, f"\n{generate_prose(50, 7)}\n"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[1]]), "kept", "clean_text", "row"
    )
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(2, generate_prose(300, 6))] * 2 + [rows[3]]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_line_rules(documents(spark, [])).count() == 0


def test_line_quality_job_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    result_df = jobs.line_quality(spark, str(sample_dir))
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(result_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in rows
    )

    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = to_multiset(result_df.filter("NOT base_failed"), "doc_id", "kept")
    confusion = Counter(
        (labels[doc_id], is_kept) for doc_id, is_kept in predictions if doc_id in labels
    )
    assert confusion[1, True] > 50 * confusion[1, False]
    assert confusion[0, False] > 3 * confusion[0, True]
