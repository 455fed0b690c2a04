"""Message tokens and severity levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits in the lower-cased text.
TOKEN_RE = r"[\p{L}\p{Nd}]+"

ERROR, WARN, INFO, DEBUG, UNKNOWN = "ERROR", "WARN", "INFO", "DEBUG", "UNKNOWN"


def tokens(message: Column) -> Column:
    """Array of the message's tokens in order, repeats kept; null for a null message."""
    return F.regexp_extract_all(F.lower(message), F.lit(TOKEN_RE), 0)


def level(severity: Column) -> Column:
    """Severity 0-3 is ERROR, 4 WARN, 5-6 INFO, 7 DEBUG; null (or out of range) UNKNOWN."""
    return (
        F.when(severity.between(0, 3), F.lit(ERROR))
        .when(severity == 4, F.lit(WARN))
        .when(severity.between(5, 6), F.lit(INFO))
        .when(severity == 7, F.lit(DEBUG))
        .otherwise(F.lit(UNKNOWN))
    )


def is_error(severity: Column) -> Column:
    return F.coalesce(severity.between(0, 3), F.lit(False))


def is_warning(severity: Column) -> Column:
    return F.coalesce(severity == 4, F.lit(False))
