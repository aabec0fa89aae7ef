"""Categorical encoding and missing-value imputation. Fit and transform are separate steps, so that
training and scoring share the same feature layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from staywatch.functions.expressions import quoted, text
from staywatch.operators.frames import value_counts
from staywatch.operators.joins import lookup_join
from staywatch.operators.ranking import top_n_per_key
from staywatch.operators.running import with_row_number
from staywatch.sources.workspace import staged


def fit_levels(df: DataFrame, column: str) -> list[str]:
    """Return a column's distinct non-null strings, sorted by code point, to name one-hot columns.

    They are collected to the driver because they define a schema. ``with_indicators`` avoids this.
    """
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def one_hot(df: DataFrame, column: str, output_cols: Mapping[str, str]) -> DataFrame:
    """Replace a column with a 0/1 column per level in ``output_cols``.

    Any other value is encoded as all zeros.
    """
    indicators = (
        f"{_is_level(column, level)} AS {quoted(name)}"
        for level, name in output_cols.items()
    )
    return df.selectExpr("*", *indicators).drop(column)


def with_indicators(df: DataFrame, column: str, train_df: DataFrame) -> DataFrame:
    """Add ``indicators``, a one-hot array over the column's levels in ``train_df``.

    Levels are sorted by code point, and any other value is encoded as all zeros. The levels stay
    in a DataFrame, so neither the query plan nor the data collected grows with cardinality.
    """
    codes_df = staged(fit_codes(value_counts(train_df, [column]).dropna()))
    num_levels = codes_df.count()
    encoded_df = lookup_join(
        df, codes_df.selectExpr(f"value AS {quoted(column)}", "code AS _code"), [column]
    )
    one_hot_expr = f"array_repeat(0, _code) || array(1) || array_repeat(0, {num_levels} - _code - 1)"
    indicators = expr(f"coalesce({one_hot_expr}, array_repeat(0, {num_levels}))")
    return encoded_df.withColumn("indicators", indicators).drop("_code")


def _is_level(column: str, level: str) -> str:
    return f"CAST({quoted(column)} <=> {text(level)} AS INT)"


def fit_codes(counts_df: DataFrame) -> DataFrame:
    """Add ``code`` to ``value_counts`` output, numbering each column's values from 0, null last."""
    codes_df = with_row_number(
        counts_df, ["column_name"], ["value IS NULL", "value"], "code", start=0
    )
    return codes_df.selectExpr(
        "column_name", "value", "CAST(code AS INT) AS code", "row_count"
    )


def label_encode(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame | None = None
) -> DataFrame:
    """Replace each column with ``<column>_code``.

    ``codes_df`` is the output of ``fit_codes``. If omitted, the codes are fitted on ``df``.
    """
    if codes_df is None:
        codes_df = fit_codes(value_counts(df, columns))
    for column in columns:
        mapping_df = codes_df.filter(f"column_name = {text(column)}").selectExpr(
            f"value AS {quoted(column)}", f"code AS {quoted(column + '_code')}"
        )
        df = lookup_join(df, mapping_df, [column], nulls_match=True).drop(column)
    return df


def fit_fill_values(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> dict[str, float | str]:
    """Return the mean of each numeric column and the mode of each categorical column.

    Ties go to the smallest string. Columns with no non-null values are omitted.
    """
    fill_values = {}
    if numeric_cols:
        means_df = df.selectExpr(
            *(f"avg(CAST({quoted(name)} AS DOUBLE))" for name in numeric_cols)
        )
        fill_values.update(zip(numeric_cols, means_df.first()))
    if categorical_cols:
        counts_df = value_counts(df, categorical_cols).filter("value IS NOT NULL")
        modes_df = top_n_per_key(
            counts_df, ["column_name"], ["row_count DESC", "value"]
        )
        fill_values.update((row.column_name, row.value) for row in modes_df.collect())
    return {name: value for name, value in fill_values.items() if value is not None}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Impute nulls with the fitted values, and count each row's imputed values in ``filled``."""
    null_count = (
        " + ".join(f"CAST({quoted(name)} IS NULL AS INT)" for name in fill_values)
        or "0"
    )
    return df.selectExpr("*", f"{null_count} AS filled").withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def class_sizes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the (negative, positive) row counts."""
    counts_df = df.selectExpr(
        f"count_if(NOT {quoted(label)})", f"count_if({quoted(label)})"
    )
    return tuple(counts_df.first())


def class_weight(label: str, weights: tuple[int, int]) -> Column:
    """Build a row weight column from the (negative, positive) class weights."""
    negative, positive = weights
    return expr(f"IF({quoted(label)}, {positive}L, {negative}L)")
