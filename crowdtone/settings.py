"""Configuration for post weighting and advice thresholds."""

from dataclasses import dataclass

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Tone labels, in tie-breaking order.
TONES = ("negative", "neutral", "positive")

POST_TOPIC = "investing"
AGGREGATE_TOPIC = "aggregated_results"


@dataclass(frozen=True)
class Weighting:
    """Parameters for weighting a post by its score, comment count and age.

    Attributes:
        as_of: Reference time for post age, in Unix seconds; None uses the query or batch time.
        score_cap: Score at which the score factor reaches its maximum of 2.
        comment_cap: Comment count at which the comment factor reaches its maximum of 2.
        half_life: Half-life of the time decay, in seconds.
    """

    as_of: float | None = None
    score_cap: int = 500
    comment_cap: int = 100
    half_life: float = WEEK

    def __post_init__(self) -> None:
        if min(self.score_cap, self.comment_cap, self.half_life) <= 0:
            raise ValueError("caps and half-life must be positive")


@dataclass(frozen=True)
class AdviceRule:
    """Thresholds for deriving advice from sentiment totals.

    Attributes:
        threshold: Margin between the positive and negative shares required for Buy or Sell.
        min_mentions: Minimum mention count, below which the advice is Insufficient.
    """

    threshold: float = 0.15
    min_mentions: int = 10

    def __post_init__(self) -> None:
        if self.threshold < 0 or self.min_mentions < 0:
            raise ValueError("threshold and minimum count must not be negative")
