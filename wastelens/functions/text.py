"""Normalisation, matching and tokenisation of manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
NO_BREAK_SPACE = "\u00a0"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(text, F.lit(WHITESPACE))


def lower_trimmed(text: Column) -> Column:
    """Lowercase the string and trim surrounding spaces, but not other whitespace."""
    return F.lower(F.trim(text))


def fold(text: Column) -> Column:
    """Normalise text for comparison: lowercase it, then collapse and trim whitespace. Accents are preserved."""
    return F.trim(
        F.regexp_replace(F.lower(text), f"[{WHITESPACE}{NO_BREAK_SPACE}]+", " ")
    )


def shape(text: Column) -> Column:
    """Build a format mask by replacing each ASCII digit with ``9`` and each ASCII letter with ``a``."""
    return F.translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "a" * len(string.ascii_letters),
    )


def words(text: Column) -> Column:
    """Tokenise Unicode text into lowercase words, keeping inner hyphens and apostrophes. Null returns ``[]``."""
    word_chars = r"[\p{L}\p{M}\p{N}\p{So}]++"
    return F.regexp_extract_all(
        F.lower(F.ifnull(text, F.lit(""))),
        F.lit(f"{word_chars}(?:['-]{word_chars})*+"),
        0,
    )


def segments(name: Column) -> Column:
    """Split a name on commas and parentheses into non-empty segments. Null returns ``[]``."""
    return F.regexp_extract_all(F.ifnull(name, F.lit("")), F.lit(r"[^,()]+"), 0)
