"""Normalization of labels and codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return F.nullif(text, F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim spaces and lowercase independently of the system locale, returning null if the result is empty."""
    return null_if_empty(F.lower(F.collate(F.trim(text), "UNICODE")).cast("string"))


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so that codes can be compared case-insensitively."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
