"""UTC date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crowdtone.settings import DAY

# Creation times that are non-positive or at least this large are placeholders or in the wrong unit.
MAX_EPOCH_SECONDS = 4_000_000_000


def is_valid_epoch(epoch_seconds: str = "created_utc") -> Column:
    """Return whether epoch seconds are strictly between 0 and `MAX_EPOCH_SECONDS`."""
    return expr(f"{epoch_seconds} > 0 AND {epoch_seconds} < {MAX_EPOCH_SECONDS}")


def epoch_to_utc_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(int(floor(floor({epoch_seconds}) / {DAY})))")


def timestamp_to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_utc_date(f"unix_seconds({timestamp_col})")


def end_of_day(date_col: str, offset_days: int = 0) -> Column:
    """Return the UTC midnight at the end of `date_col` plus `offset_days`, in epoch seconds."""
    return expr(f"(unix_date({date_col}) + {offset_days + 1}L) * {DAY}")
