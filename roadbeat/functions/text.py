"""Helpers for ASCII-only strings, such as column names and geohashes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so non-ASCII characters (e.g. the Kelvin sign) never map to ASCII."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
