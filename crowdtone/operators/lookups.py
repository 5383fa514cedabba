"""Text lookups that broadcast the table if it passes a size check and otherwise use a join."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex

from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.session import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_ROW_BYTES = 512
MAX_BROADCAST_KEY_CHARACTERS = 4_000_000


def collect_small_lookup(
    table: DataFrame, key: str, value: str, max_rows: int = MAX_BROADCAST_ROWS
) -> dict[str, str] | None:
    """Collect two string columns into a dict, or return None if they exceed the broadcast limits.

    The amount of data collected to the driver for the check is bounded regardless of table size.
    """
    within_limit = (
        f"octet_length({key}) + octet_length({value}) <= {MAX_BROADCAST_ROW_BYTES}"
    )
    rows = (
        table.filter(f"{key} <> '' AND {value} IS NOT NULL")
        .selectExpr(
            f"if({within_limit}, {key}, NULL)", f"if({within_limit}, {value}, NULL)"
        )
        .take(max_rows + 1)
    )
    entries = dict(rows)
    if len(rows) > max_rows or None in entries:
        return None
    return entries if sum(map(len, entries)) <= MAX_BROADCAST_KEY_CHARACTERS else None


def apply_per_distinct_text(
    posts: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct texts and join the resulting columns back to the posts.

    Use this for columns that require a join and an aggregation; the posts need no unique key.
    `transform` receives `text_key` and `text` and must return at most one row per key.
    """
    keyed = posts.withColumn("text_key", unhex(sha2("text", 256)))
    results = materialize(transform(keyed.select("text_key", "text").distinct()))
    return join_lookup_table(keyed, results, ["text_key"], "left").drop("text_key")
