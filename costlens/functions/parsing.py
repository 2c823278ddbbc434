"""Strict parsing of the text fields of a cost export.

Every parser returns the typed value and leaves a NULL for a value that is
missing; ``is_missing`` and ``parse_error`` tell a missing field from one that
does not parse, so a loader can fail and a validator can quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as NULL (missing), compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "null")

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
WHITE_SPACE = " \t\n\v\f\r"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(raw: Column) -> Column:
    """The text without the white space around it, tabs and line breaks included."""
    return F.btrim(raw, F.lit(WHITE_SPACE))


def is_missing(raw: Column, trim: bool = False) -> Column:
    v = strip_space(raw) if trim else raw
    return raw.isNull() | v.isin(*MISSING_TOKENS)


def _decimal(raw: Column) -> Column:
    t = strip_space(raw)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,10)"))


def parse_text(raw: Column) -> Column:
    """Text unchanged (case and spaces kept); missing tokens become NULL."""
    return F.when(~is_missing(raw), raw)


def parse_date(raw: Column) -> Column:
    """ISO ``yyyy-MM-dd`` date of a real calendar day, else NULL."""
    return F.when(raw.rlike(ISO_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def parse_cost(raw: Column) -> Column:
    """Number rounded to 2 decimals, halves away from zero, as a double."""
    return F.round(_decimal(raw), 2).cast("double")


def parse_utilization(raw: Column) -> Column:
    """Number rounded to the nearest integer, halves to even (65.7 gives 66)."""
    d = F.bround(_decimal(raw), 0)
    return F.when(d.between(-2147483648, 2147483647), d.cast("int"))


def parse_flag(raw: Column) -> Column:
    """``True`` or ``False`` in any case."""
    low = F.lower(F.trim(raw))
    return F.when(low == "true", True).when(low == "false", False)


def parse_int(raw: Column) -> Column:
    t = strip_space(raw)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


PARSERS = {
    "date": parse_date,
    "team": parse_text,
    "resource_category": parse_text,
    "resource_name": parse_text,
    "cost": parse_cost,
    "utilization": parse_utilization,
    "is_weekend": parse_flag,
    "month": parse_int,
    "quarter": parse_text,
}

NUMERIC_FIELDS = ("cost", "utilization", "month")


def field_missing(name: str, raw: Column) -> Column:
    return is_missing(raw, trim=name in NUMERIC_FIELDS)


def parse_error(name: str, raw: Column) -> Column:
    """True when the field is present but does not parse."""
    return ~field_missing(name, raw) & PARSERS[name](raw).isNull()
