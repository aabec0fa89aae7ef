"""Extract fields from JSON string columns, parsing each document once."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from staywatch.functions.expressions import quoted, text

# Random sentinel, generated per process so that it cannot collide with document content.
_NUMBER_MARKER = secrets.token_hex(16)
# From the end of the previous match, captures everything up to the next number, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9eE.+-]++)'
# Numbers that would expand to more zeros than this stay in scientific notation.
_MAX_ZEROS = 100_000


class JsonField(NamedTuple):
    """A field in a JSON column, addressed by a case-sensitive, dot-separated path."""

    document: str
    path: str


def with_json_fields(df: DataFrame, fields: Mapping[str, JsonField]) -> DataFrame:
    """Add each field as a string column with the given name.

    Strings are unescaped, numbers are plain decimals without trailing zeros, and objects and
    arrays are compact JSON. A field is null if any part of the document is invalid JSON, if the
    path traverses a non-object, or if it resolves to a JSON null.
    """
    json_cols = sorted({field.document for field in fields.values()})
    raw_exprs = [
        f"{_variant_get_sql(field, 'string')} AS _raw{i}"
        for i, field in enumerate(fields.values())
    ]
    normalized_exprs = [
        f"{_normalize_value_sql(f'_raw{i}', field)} AS {quoted(name)}"
        for i, (name, field) in enumerate(fields.items())
    ]
    extracted_df = _parsed(df, json_cols).selectExpr("*", *raw_exprs)
    return extracted_df.selectExpr(*map(quoted, df.columns), *normalized_exprs)


def compute_field_coverage(df: DataFrame, fields: Iterable[JsonField]) -> DataFrame:
    """For each field, count the documents that are null, are malformed, lack it or contain it."""
    fields = list(fields)
    json_cols = sorted({field.document for field in fields})
    count_exprs = (f"""struct(
            {text(field.document)} AS document,
            {text(field.path)} AS path,
            count(*) - count({quoted(field.document)}) AS null_documents,
            count({quoted(field.document)}) - count({_tree(field.document)}) AS malformed,
            count({_tree(field.document)}) - count_if(_present{i}) AS absent,
            count_if(_present{i}) AS present)""" for i, field in enumerate(fields))
    presence_exprs = (
        f"{_variant_get_sql(field, 'string')} IS NOT NULL AS _present{i}"
        for i, field in enumerate(fields)
    )
    flagged_df = _parsed(df, json_cols).selectExpr("*", *presence_exprs)
    return flagged_df.selectExpr(
        f"array({', '.join(count_exprs)}) AS counts"
    ).selectExpr("inline(counts)")


def _tree(json_col: str) -> str:
    return quoted(f"_tree_{json_col}")


def _variant_get_sql(field: JsonField, target_type: str) -> str:
    return f"try_variant_get({_tree(field.document)}, {text('$[0].' + field.path)}, '{target_type}')"


def _normalize_value_sql(raw_col: str, field: JsonField) -> str:
    """Build SQL that undoes two rare Spark conversions: casting numbers to double and sorting keys.

    The variant type lookup is slow, so it only runs on strings that look affected. The lambda
    keeps that branch out of codegen. With ten fields, the generated code would otherwise be too
    large for the JVM to compile.
    """
    needs_type_check = f"""startswith({raw_col}, '{{') OR startswith({raw_col}, '[')
        OR {raw_col} < ':' AND contains({raw_col}, '.') OR endswith({raw_col}, 'Infinity')"""
    normalized = f"""IF(kind = 'STRING' OR startswith(kind, 'DECIMAL'), {raw_col},
        transform(array({_lossless_json_sql(field)}), written ->
            IF(kind = 'DOUBLE', {_plain_decimal_sql("written")}, written))[0])"""
    variant_type = f"schema_of_variant({_variant_get_sql(field, 'variant')})"
    return f"IF({needs_type_check}, transform(array({variant_type}), kind -> {normalized})[0], {raw_col})"


def _lossless_json_sql(field: JsonField) -> str:
    """Build SQL for a field's compact JSON, parsing numbers as tagged strings to keep all digits."""
    replacement = text(f'$1"{_NUMBER_MARKER}$2"')
    tagged_json = f"regexp_replace({quoted(field.document)}, {text(_NEXT_NUMBER_PATTERN)}, {replacement})"
    extracted = f"get_json_object({tagged_json}, {text('$.' + field.path)})"
    return f"""regexp_replace({extracted}, '"?{_NUMBER_MARKER}([^"]+)"?', '$1')"""


def _plain_decimal_sql(number: str) -> str:
    """Build SQL that expands a JSON number to plain decimal notation and trims redundant zeros."""
    integer_part, fraction, exponent = (
        f"regexp_extract({number}, '{pattern}')"
        for pattern in ("([0-9]+)", "[.]([0-9]+)", "[eE](.+)")
    )
    shifted = f"""regexp_replace(
        overlay(repeat('0', 1 - least(shift, 0)) || {integer_part} || {fraction} || repeat('0', shift)
            PLACING '.' FROM length({integer_part}) + greatest(shift, 0) + 2 FOR 0),
        '^0+(?=[0-9])|[.]0*+$|(?<=[1-9])0++$', '')"""
    sign = f"IF({number} RLIKE '^-[0.]*[1-9]', '-', '')"
    return f"""transform(array(try_cast(coalesce(nullif({exponent}, ''), '0') AS INT)), shift ->
        IF(shift >= -{_MAX_ZEROS} AND shift <= {_MAX_ZEROS}, {sign} || {shifted}, {number}))[0]"""


def _parsed(df: DataFrame, json_cols: list[str]) -> DataFrame:
    """Parse each JSON column into the first element of a variant array, or null if malformed.

    Spark's parser ignores trailing content after the first value. To detect it, each document is
    wrapped in an array and is only valid if the next element is the sentinel.
    """
    suffix = text(f',"{_NUMBER_MARKER}"]')
    wrapped_exprs = (
        f"try_parse_json(concat('[', {quoted(json_col)}, {suffix})) AS _wrapped{i}"
        for i, json_col in enumerate(json_cols)
    )
    validated_exprs = (
        f"""IF(try_variant_get(_wrapped{i}, '$[1]', 'string') = {text(_NUMBER_MARKER)},
            _wrapped{i}, NULL) AS {_tree(json_col)}"""
        for i, json_col in enumerate(json_cols)
    )
    return df.selectExpr("*", *wrapped_exprs).selectExpr("*", *validated_exprs)
