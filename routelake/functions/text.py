"""Label normalisation used to find spelling variants."""

from pyspark.sql import Column, functions as F

from routelake.functions._util import as_col


def strip_spaces(text: Column | str) -> Column:
    """Outer white space removed (Unicode classes)."""
    return F.regexp_replace(as_col(text), r"(?U)^\s+|\s+$", "")


def normalize_label(text: Column | str) -> Column:
    """Outer white space removed and lower-cased by Unicode rules."""
    return F.lower(strip_spaces(text))
