"""Parsing and normalising raw extract text with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.trim(_col(c), F.lit(" \t\n\r\f\v\u00a0"))


def clean(c: Column | str) -> Column:
    """Stripped text; empty text becomes NULL."""
    t = strip(c)
    return F.when(t != "", t)


def integer_text(c: Column | str, type_: str = "smallint") -> Column:
    """An optional minus sign and digits, as an integer of the given type; anything else is NULL."""
    t = clean(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast(type_))


def money_text(c: Column | str, type_: str = "decimal(12,2)") -> Column:
    """An optional minus sign, digits and at most two decimals after a point; anything else is NULL."""
    t = clean(c)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), t.try_cast(type_))


def compact_date(c: Column | str) -> Column:
    """A valid calendar date written yyyyMMdd; other forms and impossible dates are NULL."""
    t = clean(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def disease_code3(c: Column | str) -> Column:
    """Trim, upper-case, drop '.', keep the first three characters; empty gives NULL."""
    t = F.substring(F.regexp_replace(F.upper(strip(c)), r"\.", ""), 1, 3)
    return F.when(t != "", t)


def municipality_code_kind(c: Column | str) -> Column:
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{6}$"), F.lit("ibge6")).when(t.rlike(r"^[0-9]{7}$"), F.lit("ibge7"))


def valid_competence(c: Column | str) -> Column:
    """A billing month of six digits forming yyyyMM with month 01-12."""
    col = _col(c)
    return col.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
