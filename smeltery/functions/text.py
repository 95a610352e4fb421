"""Text normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed during normalization: space, tab, line feed, carriage return and form feed.
WHITESPACE_CHARS = " \t\n\r\f"

# The two uppercase letters whose lowercase form would otherwise gain a character or depend on the next letter.
LOWERCASE_OVERRIDES = {"İ": "i", "Σ": "σ"}


def normalize_text(text: Column | str) -> Column:
    """Trim whitespace and lowercase each character independently, preserving internal and non-breaking spaces."""
    text = F.btrim(text, F.lit(WHITESPACE_CHARS))
    for uppercase, lowercase in LOWERCASE_OVERRIDES.items():
        text = F.replace(text, F.lit(uppercase), F.lit(lowercase))
    return F.lower(text)


def normalize_text_or_null(text: Column | str) -> Column:
    """Normalize text, converting blank values to null."""
    return F.nullif(normalize_text(text), F.lit(""))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def parse_number(text: Column | str) -> Column:
    """Parse ASCII digits with optional surrounding spaces as a bigint, returning null for any other input."""
    return F.when(
        F.rlike(text, F.lit(r"\A *[0-9]+ *\z")), F.trim(text).try_cast("bigint")
    )
