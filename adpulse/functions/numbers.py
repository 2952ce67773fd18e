"""Number parsing with the rules of the log format.

Log fields are read the way Java's ``Integer.parseInt`` and
``Double.parseDouble`` read them.  Spark's ``try_cast`` follows the same
grammar with a few extra spellings, which we exclude:

* ints: Spark trims surrounding blanks and control characters (``' 1'``,
  ``'1\\r'``); Java does not, so a field whose first or last character is
  at most U+0020 or is U+007F is not a number;
* doubles: Spark also accepts ``inf``, ``infinity`` and ``nan`` in any case;
  Java only ``NaN`` and ``[+-]Infinity``.  Those spellings are recognised by
  trimming characters up to U+0020 and comparing with short literal lists.

Everything stays a built-in expression and the common path is a plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020, which both parsers ignore around a double.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))

# Special values Spark's cast accepts (compared in lower case).
_SPARK_SPECIALS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan", "+nan", "-nan"]
# The spellings Java accepts among them (compared exactly).
_JAVA_SPECIALS = ["NaN", "Infinity", "+Infinity", "-Infinity"]


def java_int(c: Column) -> Column:
    """32-bit int of ``c``, or NULL unless it is an optional sign and ASCII digits in range."""
    first, last = F.substring(c, 1, 1), F.substring(c, -1, 1)
    blank_edge = (first <= " ") | (last <= " ") | (first == "\x7f") | (last == "\x7f")
    return F.when(~blank_edge, c.try_cast("int"))


def java_double(c: Column) -> Column:
    """Double of ``c``, or NULL when the text is not a Java floating-point literal."""
    text = F.trim(c, F.lit(_EDGE_CHARS))
    spark_only = F.lower(text).isin(_SPARK_SPECIALS) & ~text.isin(_JAVA_SPECIALS)
    return F.when(~spark_only, c.try_cast("double"))
