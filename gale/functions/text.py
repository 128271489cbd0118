"""Text cleaning expressions used on landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as one pattern.
EDGE_SPACE = r"^\s+|\s+$"
# A generation value after commas became points: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


# White-space characters removed around free-text labels and numbers (space, tab, newlines, feeds).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, not only spaces).

    A character-set trim, several times cheaper than a regular expression on every row.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def canon(c: Column | str) -> Column:
    """Strip and upper-case a free-text label so case and blanks do not matter."""
    return F.upper(strip(c))


# Exact type of parsed generation values: sums are exact and independent of row order.
READING_DECIMAL = "decimal(38,9)"


def decimal_comma_as_point(c: Column | str, to: str = READING_DECIMAL) -> Column:
    """Generation-file dialect: every comma becomes a point; anything not plain decimal is missing.

    ``'100,5'`` reads 100.5, while ``'1.234,5'``, ``''``, ``'NaN'`` and ``'12..5'`` are NULL.
    Values are exact decimals so that hourly sums do not depend on summation order.
    """
    t = F.replace(strip(c), F.lit(","), F.lit("."))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(to))


def thousands_point_decimal_comma(c: Column | str) -> Column:
    """Registry dialect: with a comma present, points are thousands marks (``4.500,00`` is 4500).

    Without a comma the text is read as it is; anything not plain decimal is missing.
    """
    t = strip(c)
    t = F.when(t.contains(","), F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")).otherwise(t)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
