"""Declarative layouts for delimited lines, and a parser that validates and casts their fields.

Spark's CSV reader would unquote, trim, and parse numbers and dates leniently. These feeds have no
quoting, and malformed lines must be quarantined with a reason, so each field is validated separately.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.frames import with_column_evaluated_once


@dataclass(frozen=True)
class FieldFormat:
    """The text format of a field and the Spark type it is cast to."""

    type: str
    pattern: str | None = None
    implied_suffix: str = ""
    empty_is_zero: bool = False

    def or_empty(self) -> FieldFormat:
        return replace(self, empty_is_zero=True)

    def read(self, text: Column) -> Column:
        """Parse the text, returning null if it doesn't match this format or is an invalid date."""
        if self.pattern is None:
            return text
        full_text = (
            F.concat(text, F.lit(self.implied_suffix)) if self.implied_suffix else text
        )
        value = F.when(
            matches_pattern(text, self.pattern), full_text.try_cast(self.type)
        )
        return (
            value.when(text == "", F.lit(0).cast(self.type))
            if self.empty_is_zero
            else value
        )


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


# Regex patterns for the numbers and timestamps in the feeds.
INT_PATTERN = "-?[0-9]{1,9}"
NUMBER_PATTERN = rf"{INT_PATTERN}(?:\.[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

TEXT = FieldFormat("string")
ID = FieldFormat("bigint", "-?[0-9]{1,18}")
INT = FieldFormat("int", INT_PATTERN)
SMALLINT = FieldFormat("smallint", "-?[0-9]{1,4}")
FLOAT = FieldFormat("float", NUMBER_PATTERN)
DOUBLE_FORMAT = FieldFormat("double", NUMBER_PATTERN)
MONEY_FORMAT = FieldFormat("decimal(12,2)", rf"{INT_PATTERN}(?:\.[0-9]{{1,2}})?")
UTC_TIMESTAMP_FORMAT = FieldFormat(
    "timestamp", f"{_DATE_PATTERN} {_TIME_PATTERN}", implied_suffix="Z"
)
ZONED_TIMESTAMP_FORMAT = FieldFormat(
    "timestamp", f"{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-][0-9]{{2}}:?[0-9]{{2}})"
)
LOCAL_MINUTE_FORMAT = FieldFormat(
    "timestamp_ntz", f"{_DATE_PATTERN} [0-9]{{1,2}}:[0-9]{{1,2}}"
)
LOCAL_TIMESTAMP_FORMAT = FieldFormat(
    "timestamp_ntz", rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
)


@dataclass(frozen=True)
class Field:
    """A field to extract from a line. Positions are 1-based."""

    position: int
    name: str
    form: FieldFormat = TEXT


@dataclass(frozen=True)
class RecordLayout:
    """The layout of a line with exactly ``width`` fields, or at least that many if ``allows_more``."""

    width: int
    fields: tuple[Field, ...]
    separator: str = ","
    allows_more: bool = False

    def text_of(self, name: str) -> Column:
        """Return the raw text of a field in the output of :func:`parse_lines`."""
        (position,) = (field.position for field in self.fields if field.name == name)
        return F.get("fields", position - 1)

    def with_patterns(self, replacements: Mapping[str, str]) -> RecordLayout:
        """Return a copy of this layout with the given regex patterns replaced."""

        def replace_pattern(field_format: FieldFormat) -> FieldFormat:
            return replace(
                field_format,
                pattern=replacements.get(field_format.pattern, field_format.pattern),
            )

        fields = tuple(
            replace(field, form=replace_pattern(field.form)) for field in self.fields
        )
        return replace(self, fields=fields)


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``fields`` (the raw strings), ``record`` (the typed values) and ``reason``.

    ``reason`` is the first validation error of a malformed line, or null for a well-formed one. One
    trailing carriage return is stripped; nothing else is trimmed, and empty fields are counted.
    """
    content = F.expr(
        r"coalesce(IF(endswith(line, '\r'), left(line, length(line) - 1), line), '')"
    )
    with_fields = lines.withColumn("fields", F.split(content, layout.separator))
    values = (
        field.form.read(layout.text_of(field.name)).alias(field.name)
        for field in layout.fields
    )
    with_record = with_column_evaluated_once(with_fields, "record", F.struct(*values))

    field_count = F.size("fields")
    reason = F.when((field_count == 1) & (F.get("fields", 0) == ""), "empty line").when(
        (
            field_count < layout.width
            if layout.allows_more
            else field_count != layout.width
        ),
        F.format_string(f"%d fields instead of {layout.width}", field_count),
    )
    for field in layout.fields:
        reason = reason.when(F.col("record")[field.name].isNull(), f"bad {field.name}")
    return with_record.withColumn("reason", reason)


def filter_valid_lines(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Drop malformed lines. With ``strict``, a malformed line fails the job instead."""
    is_valid = F.col("reason").isNull()
    if not strict:
        return parsed.filter(is_valid)
    error_message = F.format_string("malformed line (%s): %s", "reason", "line")
    return parsed.filter(F.when(is_valid, True).otherwise(F.raise_error(error_message)))


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source and ``reason``, ready for quarantine."""
    return parsed.filter(F.col("reason").isNotNull()).drop("fields", "record")


def drop_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Keep only what a table and its quarantine need, so one parse can be cached for both."""
    return parsed.drop("fields").withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )
