"""Column functions for place records (hotels) and raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def place_query(
    name: str | Column = "Name",
    address: str | Column = "Address",
    city: str | Column = "City",
    country: str | Column = "Country",
) -> Column:
    """The text sent to a geocoder: ``Name, Address, City, Country``.

    Parts are joined by a comma and one space and are not trimmed or normalised;
    a NULL part is written as the four letters ``null``. Never NULL.
    """
    return F.format_string("%s, %s, %s, %s", _col(name), _col(address), _col(city), _col(country))


def normalized_place(text: str | Column) -> Column:
    """Lower-cased text with every whitespace run made one space and edge whitespace removed.

    Used to spot stored answers that differ from a place text only in case or spacing.
    """
    # one letter for one: lower() alone makes two of the first and another sigma at the end of a word
    lowered = F.lower(F.translate(_col(text), "İΣ", "iσ"))
    return F.regexp_replace(F.regexp_replace(lowered, r"\p{javaWhitespace}+", " "), r"^ | \z", "")


# A double-quoted CSV field: a quote, then anything but a quote or a doubled quote,
# up to the closing quote (or the end of the line when the quote is never closed).
# The repeats never give back what they took, so a long field needs no deep stack.
_QUOTED_FIELD = r"\"[^\"]*+(?:\"\"[^\"]*+)*+(?:\"|\z)"


def csv_field_count(line: str | Column) -> Column:
    """Number of fields of one CSV record: commas outside double quotes separate fields."""
    unquoted = F.regexp_replace(_col(line), _QUOTED_FIELD, "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def without_final_cr(line: str | Column) -> Column:
    """The line without one carriage return at its end."""
    return F.regexp_replace(_col(line), "\r\\z", "")
