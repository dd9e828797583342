"""Parsers for a Q&A site's XML dump (one element per line) and a list of languages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.frames import with_column_evaluated_once
from kerbline.sources.layouts import (
    ID,
    INT,
    LOCAL_TIMESTAMP_FORMAT,
    TEXT,
    matches_pattern,
)

# Post columns and their formats. Each maps to the XML attribute of the same name in CamelCase.
POST_FIELD_FORMATS = {
    "id": ID,
    "post_type_id": INT,
    "creation_date": LOCAL_TIMESTAMP_FORMAT,
    "score": INT,
    "view_count": INT,
    "body": TEXT,
    "owner_user_id": ID,
    "last_editor_user_id": ID,
    "last_editor_display_name": TEXT,
    "last_edit_date": LOCAL_TIMESTAMP_FORMAT,
    "last_activity_date": LOCAL_TIMESTAMP_FORMAT,
    "title": TEXT,
    "tags": TEXT,
    "answer_count": INT,
    "comment_count": INT,
    "favorite_count": INT,
    "community_owned_date": LOCAL_TIMESTAMP_FORMAT,
}

_ATTRIBUTE_NAME_PATTERN = r"[^\s=<>/]++"
_ATTRIBUTE_ASSIGNMENT_PATTERN = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_WRAPPER_LINE_PATTERN = r"\uFEFF?\s*+(?:<\?xml[^>]*\?>|</?(?!row>)\w+>)\s*+"

LANGUAGE_HEADER = "name,link"


def decode_posts(lines_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add a ``fields`` struct with the decoded XML attribute strings for the given columns.

    The struct is null unless the line is a single well-formed ``<row ... />`` element.
    """
    attributes = {name: _to_attribute_name(name) for name in columns}
    decoded_df = with_column_evaluated_once(
        lines_df, "xml", _parse_xml_row(F.col("line"), attributes.values())
    )
    field_cols = (
        F.col(f"xml._{attribute}").alias(name) for name, attribute in attributes.items()
    )
    is_post = F.isnotnull("xml") & F.isnull("xml.corrupt")
    return decoded_df.withColumn("fields", F.when(is_post, F.struct(*field_cols))).drop(
        "xml"
    )


def parse_posts(lines_df: DataFrame) -> DataFrame:
    """Drop the XML wrapper lines and add ``fields``, ``record`` and ``reason`` to the rest.

    ``record`` holds the typed attributes, with null for missing ones. ``reason`` is the rejection
    reason, or null if the line is a post whose numbers and dates are all valid.
    """
    content_df = lines_df.filter(
        ~matches_pattern(F.coalesce("line", F.lit("")), _WRAPPER_LINE_PATTERN)
    )
    typed_cols = (
        fmt.read(F.col(f"fields.{name}")).alias(name)
        for name, fmt in POST_FIELD_FORMATS.items()
    )
    typed_df = with_column_evaluated_once(
        decode_posts(content_df, POST_FIELD_FORMATS), "record", F.struct(*typed_cols)
    )
    reason = F.when(F.isnull("fields"), "not a row element")
    for name, fmt in POST_FIELD_FORMATS.items():
        if fmt is not TEXT:
            is_invalid = F.isnotnull(f"fields.{name}") & F.isnull(f"record.{name}")
            reason = reason.when(is_invalid, f"bad {_to_attribute_name(name)}")
    return typed_df.withColumn("reason", reason)


def _to_attribute_name(column: str) -> str:
    return column.title().replace("_", "")


def _parse_xml_row(line: Column, attributes: Collection[str]) -> Column:
    """Parse the attributes of a single ``<row ... />`` line with Spark's XML parser.

    The parser ignores content after the element, so the line is validated with a regex first. It
    also matches names case-insensitively, so in the rare case that a name differs from a known one
    only by case, it is doubled (``ID`` becomes ``IDID``) to avoid a false match. Both patterns
    consume whole attributes, so they never match inside attribute values.
    """

    def build_row_pattern(name_pattern: str) -> str:
        return rf"\s*+<row(?:\s++{name_pattern}{_ATTRIBUTE_ASSIGNMENT_PATTERN})*+\s*+/>\s*+"

    known_names = "|".join(attributes)
    unambiguous_name = (
        rf"(?:{known_names}|(?!(?i:{known_names})[\s=]){_ATTRIBUTE_NAME_PATTERN})"
    )
    any_attribute = rf"(\s)(?:({known_names})|((?i:{known_names}))|({_ATTRIBUTE_NAME_PATTERN}))({_ATTRIBUTE_ASSIGNMENT_PATTERN})"
    element = F.when(
        matches_pattern(line, build_row_pattern(unambiguous_name)), line
    ).when(
        matches_pattern(line, build_row_pattern(_ATTRIBUTE_NAME_PATTERN)),
        F.regexp_replace(line, any_attribute, "$1$2$3$3$4$5"),
    )
    schema = ", ".join(f"_{attribute} string" for attribute in attributes)
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "corrupt",
    }
    return F.from_xml(element, f"{schema}, corrupt string", options)


def explode_post_tags(lines_df: DataFrame) -> DataFrame:
    """Return one row per post tag: ``post_id``, ``post_year``, 1-based ``tag_no`` and ``tag``.

    The id and year are null if missing or unparseable. Other attributes are not validated.
    """
    posts_df = decode_posts(
        lines_df.filter(F.col("line").contains("Tags")), ["id", "creation_date", "tags"]
    )
    year = F.regexp_extract("fields.creation_date", r"\A[0-9]{4}", 0).try_cast("int")
    return posts_df.select(
        ID.read(F.col("fields.id")).alias("post_id"),
        year.alias("post_year"),
        F.posexplode(_extract_tags()).alias("tag_no", "tag"),
    ).withColumn("tag_no", F.col("tag_no") + 1)


def extract_tag_sets(lines_df: DataFrame) -> DataFrame:
    """Return the deduplicated ``tags`` array of each post that has at least one tag."""
    posts_df = decode_posts(lines_df.filter(F.col("line").contains("Tags")), ["tags"])
    return posts_df.select(F.array_distinct(_extract_tags()).alias("tags")).filter(
        F.size("tags") > 0
    )


def _extract_tags() -> Column:
    return F.regexp_extract_all("fields.tags", F.lit("<([^>]+)>"))


def parse_language_names(lines_df: DataFrame) -> DataFrame:
    """Return the distinct lowercase ``language`` names from lines with only a name and a link."""
    line = F.col("line")
    is_language = matches_pattern(line, "[^,]*,[^,]+,*") & ~matches_pattern(
        line, rf"{LANGUAGE_HEADER}\r?"
    )
    name = F.lower(F.substring_index(line, ",", 1))
    return lines_df.filter(is_language).select(name.alias("language")).distinct()
