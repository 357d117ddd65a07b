"""String expressions: payload feature extraction, key cleaning, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload rule: the text after the first literal '"feature":"' up to the next quote.
FEATURE_PATTERN = r'"feature":"([^"]*)"'

# Search tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def extract_feature(payload: Column) -> Column:
    """Feature named in a JSON text payload by the pattern rule.

    The value runs from the first literal '"feature":"' to the next quote and
    is returned as written.  No occurrence of the literal (or no closing
    quote) gives ''; a NULL payload gives NULL.  A space after the colon is
    not the literal, a nested key is, and a truncated object still matches.
    """
    return F.regexp_extract(payload, FEATURE_PATTERN, 1)


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(text)


def lower_trim(text: Column) -> Column:
    """Spaces trimmed and lower-cased."""
    return F.lower(F.trim(text))


def tokens(text: Column) -> Column:
    """Array of search tokens of a text, lower-cased first."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
