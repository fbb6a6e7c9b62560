"""Decoding and line counting of source text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a line for Python's str.splitlines: LF, CR, VT, FF,
# FS, GS, RS, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR (CRLF counts once).
LINE_BREAK_CLASS = "[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x{85}\\x{2028}\\x{2029}]"


def strict_utf8_text(content: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    as_text = content.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def normalize_newlines(text: Column) -> Column:
    """Every CRLF, then every remaining lone CR, becomes LF."""
    return F.regexp_replace(text, "\\r\\n?", "\n")


def replace_invalid_utf8(content: Column) -> Column:
    """Decode bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def line_count(text: Column) -> Column:
    """Lines as ``len(text.splitlines())`` counts them.

    Text is assumed LF-normalised, so no CRLF pair is left.  Each break ends a
    line, and a non-empty last line without a break counts too.
    """
    breaks = F.regexp_count(text, F.lit(LINE_BREAK_CLASS))
    tail = F.when((F.length(text) > 0) & ~text.rlike(LINE_BREAK_CLASS + "\\z"), 1).otherwise(0)
    return (breaks + tail).cast("int")


def content_hash(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text encoded as UTF-8."""
    return F.sha2(text.cast("binary"), 256)
