"""Column functions for coordinates stored as text.

Hotel exports keep coordinates as free text. These functions decide which texts
are missing (and so need geocoding), turn texts into doubles with the rules of a
Java ``Double.parseDouble`` and write doubles back as text the way Java prints
them. All are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java's Character.isWhitespace defines it: Unicode space separators
# except the no-break ones, plus tab, line breaks, vertical tab, form feed and
# U+001C..U+001F. The empty text matches as well.
_BLANK = r"^\p{javaWhitespace}*\z"

# Text a Java double parser accepts: between ASCII spaces and control characters an optional
# sign, then NaN, Infinity or a decimal number with optional exponent and type suffix. Spark's cast
# reads all of these, and others such as hexadecimal numbers that do not count.
_NUMBER = r"^[\x00-\x20]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\x00-\x20]*\z"

MISSING_MARKER = "NA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(text: str | Column) -> Column:
    """True when a coordinate text is NULL, exactly ``NA``, empty or only whitespace.

    No trimming or case folding happens first: ``na``, ``N/A`` and a padded ``NA``
    count as present. Never NULL.
    """
    t = _col(text)
    return F.coalesce(t.isNull() | (t == F.lit(MISSING_MARKER)) | t.rlike(_BLANK), F.lit(True))


def parse_coordinate(text: str | Column) -> Column:
    """Parse coordinate text to a double, NULL when the text is not a number.

    No range check is made; ``95.0`` parses to 95.0.
    """
    t = _col(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def coordinate_text(value: str | Column) -> Column:
    """Write a double as Java prints it: shortest digits that read back to the same value,
    plain with at least one decimal for 0.001 <= |v| < 1e7, else in exponent form."""
    return _col(value).cast("string")
