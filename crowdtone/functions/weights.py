"""Column expressions for post weights: score factor * comment factor * time decay."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from crowdtone.settings import Weighting


def score_factor(weighting: Weighting, score_col: str = "score") -> Column:
    """Return 1 at a score of 0 and 2 at the cap. With no lower bound, it can go negative."""
    return _capped_factor(score_col, weighting.score_cap)


def comment_factor(
    weighting: Weighting, comment_count_col: str = "comms_num"
) -> Column:
    """Return a factor that scales from 1 for no comments to 2 at the cap."""
    return _capped_factor(comment_count_col, weighting.comment_cap)


def engagement(weighting: Weighting) -> Column:
    """Return the product of the `score` and `comms_num` factors; at most 4."""
    return score_factor(weighting) * comment_factor(weighting)


def creation_time() -> Column:
    """Return `created_utc`, defaulting null or NaN to 0 (the Unix epoch)."""
    return expr("coalesce(nanvl(created_utc, 0D), 0D)")


def time_decay(weighting: Weighting, as_of: Column | None = None) -> Column:
    """Return the half-life decay since `created_utc`: 1 for future posts, 0 if the time is missing.

    `as_of` overrides `weighting.as_of` with a per-row reference time.
    """
    if as_of is None:
        configured_as_of = weighting.as_of
        as_of = (
            expr("double(current_timestamp())")
            if configured_as_of is None
            else lit(float(configured_as_of))
        )
    age = greatest(lit(0.0), as_of - creation_time())
    return F.pow(2.0, age / -float(weighting.half_life))


def post_weight(weighting: Weighting, as_of: Column | None = None) -> Column:
    """Compute a post's weight from `score`, `comms_num` and `created_utc`."""
    return engagement(weighting) * time_decay(weighting, as_of)


def _capped_factor(count_col: str, cap: int) -> Column:
    # `least` skips nulls, so without `coalesce` a null count would get the maximum factor.
    return expr(f"1 + least(coalesce({count_col}, 0), {cap}) / {cap}D")
