"""String normalization and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(column: str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(F.col(column), F.lit(""))


def folded(column: Column | str) -> Column:
    """Normalize free text for comparison: trim, lowercase, and convert empty strings to null."""
    return F.lower(F.nullif(F.trim(column), F.lit("")))


def normalize_registry_number(column: str) -> Column:
    """Return the registry number, or null for empty and all-zero placeholder values."""
    return F.when(F.col(column).rlike("[^0]"), F.col(column))


def normalize_numeric_code(column: str) -> Column:
    """Strip leading zeros so that numerically equal codes match; null for non-numeric input."""
    return F.nullif(F.regexp_extract(column, r"^\s*0*(\d+)\s*$", 1), F.lit(""))


def as_text_cell(value: Column) -> Column:
    """Prefix an apostrophe so that spreadsheets treat digits as text."""
    return F.concat(F.lit("'"), value)
