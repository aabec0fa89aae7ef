"""Formatting conversations of typed content parts for training, with built-in functions only.

A conversation becomes ``<s>`` and then, for each turn, ``[INST]role[/INST]content</s>``. The
content is the turn's parts in order: a text part gives its text, and any other a numbered
placeholder such as ``[IMAGE 2]``. In texts and roles, ``&``, ``<`` and ``[`` are written as
character references. Every control string begins with one of the last two, so no text can spell
one, not even together with its neighbours, and ``unescaped`` gives the text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    row_number,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

PART_SCHEMA = """struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>"""

BEGIN = "<s>"
OPEN_ROLE = "[INST]"
CLOSE_ROLE = "[/INST]"
END_TURN = "</s>"
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


class FlattenedPart(NamedTuple):
    """What a part becomes: a text or else a placeholder's label, and its cost in tokens."""

    text: Column
    label: Column
    n_tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each type of part. Subclass it for another model's placeholders or token costs.

    An attachment whose size is missing, negative or not a number counts as one patch, second or
    page.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part as a struct like ``Flattened``. One without a type is a text."""
        by_type: dict[str, Callable[[Column], FlattenedPart]] = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        kind = coalesce(part["type"], lit("text"))
        result = _as_struct(self.visit_other(part))
        for name, method in reversed(by_type.items()):
            result = when(kind == name, _as_struct(method(part))).otherwise(result)
        return result

    def visit_text(self, part: Column) -> FlattenedPart:
        """The tokens of a text are estimated from its bytes."""
        text = escape_text(part["text"])
        return FlattenedPart(
            text, lit(None), ceil(octet_length(text) / self.bytes_per_token)
        )

    def visit_image(self, part: Column) -> FlattenedPart:
        across = ceil(_size(part["width"]) / self.patch_pixels)
        down = ceil(_size(part["height"]) / self.patch_pixels)
        return _attachment_placeholder("IMAGE", across * down)

    def visit_audio(self, part: Column) -> FlattenedPart:
        return _attachment_placeholder(
            "AUDIO", ceil(_size(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> FlattenedPart:
        return _attachment_placeholder(
            "DOCUMENT", _size(part["pages"]) * self.tokens_per_page
        )

    def visit_other(self, part: Column) -> FlattenedPart:
        return _attachment_placeholder("FILE", lit(1))


def escape_text(text: Column) -> Column:
    """A text that can hold no control string. Null is empty."""
    text = coalesce(text, lit(""))
    for character, reference in _ESCAPE_ENTITIES.items():
        text = replace(text, lit(character), lit(reference))
    return text


def unescape_text(text: Column) -> Column:
    """The reverse of ``escaped``."""
    for character, reference in reversed(_ESCAPE_ENTITIES.items()):
        text = replace(text, lit(reference), lit(character))
    return text


def text_to_parts(text: Column) -> Column:
    """The ``parts`` of a turn that is just a text."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_record: int | None = None,
) -> DataFrame:
    """Make records from ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``.

    A record has ``conv_id``, ``section``, the ``formatted`` text, its ``loss_spans`` (``start``
    from 0 and ``length``, in UTF-8 bytes; one for each text part of the ``loss_roles``),
    ``attachments`` (each placeholder with its turn, type, ``uri``, ``start`` and ``n_tokens``) and
    the ``n_tokens`` of all parts once expanded. A record is one value. So that none grows without
    bound, give ``turns_per_record``, and each such range of turn numbers becomes a section with a
    task of its own.

    Turns go by ``turn`` with nulls last, ties by role and then by parts; repeated rows are repeated
    turns. Null roles, texts and parts are empty. Rows with a null ``conv_id`` form one
    conversation. Texts are never shortened, other columns are ignored, and no rows give no rows.
    """
    section = floor(col("turn") / turns_per_record) if turns_per_record else lit(0)
    record = ["conv_id", "section"]
    within = Window.partitionBy(*record)
    numbered = turns.select(
        "conv_id",
        section.cast("long").alias("section"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    ).withColumn(
        "number",
        row_number().over(within.orderBy(asc_nulls_last("turn"), "role", "parts")),
    )
    parts = numbered.select("*", posexplode_outer("parts").alias("place", "part"))
    so_far = within.orderBy("number", "place").rowsBetween(Window.unboundedPreceding, 0)
    pieces = _with_byte_offsets(_flatten_parts(parts, visitor, so_far), so_far)

    is_text = col("label").isNull()
    span = struct("start", octet_length("content").cast("long").alias("length"))
    attachment = struct(
        col("content").alias("placeholder"), "turn", "type", "uri", "start", "n_tokens"
    )
    piece = struct(
        "number",
        "place",
        concat("opening", "content", "closing").alias("text"),
        when(is_text & col("role").isin(*loss_roles), span).alias("span"),
        when(~is_text, attachment).alias("attachment"),
    )
    records = pieces.groupBy(*record).agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return records.select(
        *record,
        concat(lit(BEGIN), array_join("pieces.text", "")).alias("formatted"),
        array_compact("pieces.span").alias("loss_spans"),
        array_compact("pieces.attachment").alias("attachments"),
        "n_tokens",
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, placeholders included."""
    turns = split(formatted, re.escape(END_TURN))

    def parsed(turn: Column) -> Column:
        role = substring_index(substring_index(turn, CLOSE_ROLE, 1), OPEN_ROLE, -1)
        text = split_part(turn, lit(CLOSE_ROLE), lit(2))
        return struct(
            unescape_text(role).alias("role"), unescape_text(text).alias("text")
        )

    return transform(F.filter(turns, lambda turn: turn.contains(CLOSE_ROLE)), parsed)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""

    def under_mask(content: Column) -> Column:
        texts = transform(
            loss_spans, lambda s: substring(content, s["start"] + 1, s["length"])
        )
        return array_join(texts.cast("array<string>"), "")

    # The array of one element lets all spans share one conversion to bytes.
    return unescape_text(transform(array(formatted.cast("binary")), under_mask)[0])


def _flatten_parts(parts: DataFrame, visitor: PartVisitor, so_far: Window) -> DataFrame:
    """Each part's ``content``, and the markers that it adds if it opens or closes its turn."""
    place = coalesce("place", lit(0))
    header = concat(lit(OPEN_ROLE), escape_text(col("role")), lit(CLOSE_ROLE))
    flat = parts.select(
        *(
            "conv_id",
            "section",
            "turn",
            "role",
            "number",
            "place",
            "part.type",
            "part.uri",
        ),
        when(place == 0, header).otherwise("").alias("opening"),
        when(place + 1 < array_size("parts"), "").otherwise(END_TURN).alias("closing"),
        inline(array(visitor.visit(col("part")))),
    )
    placeholder = format_string("[%s %s]", "label", count("label").over(so_far))
    return flat.withColumn("content", coalesce("text", placeholder)).drop("text")


def _with_byte_offsets(pieces: DataFrame, so_far: Window) -> DataFrame:
    """Add the byte at which each piece's content starts."""
    opening, content, closing = map(octet_length, ("opening", "content", "closing"))
    end = F.sum(opening + content + closing).over(so_far) + len(BEGIN)
    return pieces.withColumn("start", end - content - closing)


def _size(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1)


def _attachment_placeholder(label: str, n_tokens: Column) -> FlattenedPart:
    return FlattenedPart(lit(None), lit(label), n_tokens)


def _as_struct(flat: FlattenedPart) -> Column:
    kinds = {"text": "string", "label": "string", "n_tokens": "long"}
    return struct(
        *(value.cast(kinds[name]).alias(name) for name, value in zip(kinds, flat))
    )
