"""Parsers for numeric and timestamp fields in archives. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Casts alone are too permissive: they accept '1e3' as seconds, or a date without a time.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_UTC_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_count(text: str) -> Column:
    """Parse a signed 32-bit integer, allowing leading and trailing spaces."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS int) END"
    )


def parse_time(text: str) -> Column:
    """Parse a numeric string or a UTC timestamp like '2024-01-05 11:24:12' into epoch seconds."""
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}'
                  THEN double(unix_seconds(try_cast(concat({text}, 'Z') AS timestamp_ltz)))
             WHEN {text} RLIKE r'{_EPOCH_SECONDS_PATTERN}' THEN try_cast({text} AS double) END
    """)
