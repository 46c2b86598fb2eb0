"""Tokenising and normalising text the way keyword search sees it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Restaurant columns whose words keyword search looks at.
SEARCHABLE_COLUMNS = ("name", "category", "locCity", "locDistrict", "locDetail")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Lower-cased tokens of a string column, in order, repeats kept; null stays null."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def keyword_terms(c) -> Column:
    """Distinct tokens of a keyword in order of first appearance: the prefixes to match."""
    return F.array_distinct(tokens(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_name(c) -> Column:
    """Trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(c), r"\s+", " "))


def normalized_email(c) -> Column:
    """E-mail compared without surrounding white space or case."""
    return F.lower(strip_ws(c))
