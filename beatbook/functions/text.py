"""Column expressions for parsing source text fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, split, when

# Accepted boolean strings. Matching ignores case and surrounding ASCII whitespace, but not non-breaking spaces.
_TRUE_STRINGS = ("true", "tru", "tr", "t", "yes", "ye", "y", "on", "1")
_FALSE_STRINGS = ("false", "fals", "fal", "fa", "f", "no", "n", "off", "of", "0")


def parse_flag(text: Column) -> Column:
    """Parse a yes/no field as a boolean. Return null for null or unrecognised values."""
    # Nearly all values are exactly "True" or "False", so check those first to avoid regex matching.
    fast_path = when(text == "False", False).when(text == "True", True)
    return fast_path.when(_matches_any(text, _FALSE_STRINGS), False).when(
        _matches_any(text, _TRUE_STRINGS), True
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array of strings, such as headers or category names. Values must not contain newlines."""
    return split(lit("\n".join(values)), "\n")


def _matches_any(text: Column, candidates: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?i)\A\s*(?:{'|'.join(candidates)})\s*\z")
