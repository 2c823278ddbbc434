"""Text of reports and exports: numbers, and line breaks written as escapes.

Numbers are formatted by Spark's ``format_number``, which rounds halves to even on the exact
binary value, as the digest is specified to print.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_dollars(x: Column) -> Column:
    """Whole dollars with comma thousands separators, e.g. ``1,234`` or ``-1,234``."""
    return F.format_number(x, 0)


def fixed(x: Column, decimals: int) -> Column:
    """Plain decimal text with ``decimals`` places and no grouping, e.g. ``-3.9``."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))


def signed_fixed(x: Column, decimals: int) -> Column:
    """Like :func:`fixed` with a leading ``+`` for values above 0."""
    return F.concat(F.when(x > 0, F.lit("+")).otherwise(F.lit("")), fixed(x, decimals))


# Line breaks are written as this sign and a letter, and so is the sign itself, which texts hardly ever hold.
ESCAPE = "\u241b"
_ESCAPED = ((ESCAPE, "e"), ("\n", "n"), ("\r", "r"))


def on_one_line(text: Column) -> Column:
    """The text with its line breaks escaped."""
    for sign, letter in _ESCAPED:
        text = F.replace(text, F.lit(sign), F.lit(ESCAPE + letter))
    return text


def with_line_breaks(text: Column) -> Column:
    """The text that :func:`on_one_line` was given."""
    for sign, letter in reversed(_ESCAPED):
        text = F.replace(text, F.lit(ESCAPE + letter), F.lit(sign))
    return text
