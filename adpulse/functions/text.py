"""String tests shared by the tag, identity and lookup operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one character that is not white space.

    White space follows Java's definition (space, tab, line breaks, U+3000
    and the other Unicode space separators except no-break spaces), so a
    value of only tabs or ideographic spaces is blank.  NULL is blank.
    """
    return F.coalesce(c.rlike(r"\P{javaWhitespace}"), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def split_ascii_whitespace(c: Column) -> Column:
    """Split on runs of ASCII white space, keeping leading/trailing empty fields."""
    return F.split(c, r"[ \t\n\x0B\f\r]+", -1)
