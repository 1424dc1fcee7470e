"""Parsing of delivered text lines and catalogue titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def strip_ws(field: Column) -> Column:
    """Trim ASCII white space (blank, tab, CR, LF, FF, VT) from both ends."""
    return F.regexp_replace(field, r"^\s+|\s+$", "")


def field_or_empty(parts: Column, index: int) -> Column:
    """1-based element of a split array, or '' when the array is shorter."""
    return F.coalesce(F.try_element_at(parts, F.lit(index)), F.lit(""))


def positive_long(text: Column) -> Column:
    """Parse a run of ASCII digits as a positive long; anything else is NULL."""
    value = F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))
    return F.when(value > 0, value)


def decimal_number(text: Column) -> Column:
    """Parse plain decimal notation (digits, optional fraction) as a double."""
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))


def release_year(title: Column) -> Column:
    """The four characters just before a title's last character, as an int.

    NULL when the title is NULL, shorter than five code points, or those four
    characters are not all digits ('X (Y) (1995)' -> 1995; a trailing space or
    a title without a year -> NULL).
    """
    four = F.substring(title, -5, 4)
    return F.when((F.char_length(title) >= 5) & four.rlike("^[0-9]{4}$"), four.cast("int"))
