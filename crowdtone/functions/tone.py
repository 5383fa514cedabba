"""Column expressions for sentiment labels and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, get

from crowdtone.settings import TONES

PROBABILITY_COLUMNS = tuple(f"p_{tone}" for tone in TONES)

# Neutral logit for the lexicon classifier, chosen so neutral is predicted only at zero net polarity.
NEUTRAL_LOGIT = 0.5


def normalize_tone(tone_col: str = "tone") -> Column:
    """Lowercase a model's label; null if it is not in `TONES`."""
    return expr(f"CASE WHEN lower({tone_col}) IN {TONES} THEN lower({tone_col}) END")


def normalize_tone_strict(tone_col: str = "tone") -> Column:
    """Lowercase a model's label; raise if it is not in `TONES`, as the model is then misconfigured."""
    unknown_tone_error = expr(
        f"raise_error(concat('unknown tone: ', coalesce({tone_col}, 'null')))"
    )
    return coalesce(normalize_tone(tone_col), unknown_tone_error)


def valid_logits(logits_col: str = "logits") -> Column:
    """Return the logits if they are exactly three finite numbers, otherwise null."""
    all_finite = " AND ".join(
        f"abs(get({logits_col}, {i})) < double('inf')" for i in range(3)
    )
    return expr(
        f"CASE WHEN size({logits_col}) = 3 AND {all_finite} THEN {logits_col} END"
    )


def polarity_to_logits(polarity_col: str = "balance") -> Column:
    """Convert net polarity (positive minus negative lexicon matches) to three sentiment logits."""
    return expr(f"array(-{polarity_col}, {NEUTRAL_LOGIT}D, {polarity_col})")


def reorder_tone_scores(scores_col: str, labels: Sequence[str]) -> Column:
    """Reorder three scores from `labels` order to negative, neutral, positive."""
    lowercase_labels = [label.lower() for label in labels]
    if sorted(lowercase_labels) != sorted(TONES):
        raise ValueError(
            f"a tone model must have exactly the labels {TONES}, not {tuple(labels)}"
        )
    return array(*(get(scores_col, lowercase_labels.index(tone)) for tone in TONES))


def top_label(scores_col: str) -> Column:
    """Return the argmax label of scores in `TONES` order (the first on ties); null for null input."""
    cases = " ".join(
        f"WHEN {scores_col}[{i}] THEN '{tone}'" for i, tone in enumerate(TONES)
    )
    return expr(f"CASE array_max({scores_col}) {cases} END")


def softmax(logits_col: str) -> dict[str, Column]:
    """Compute `p_negative`, `p_neutral` and `p_positive` with a numerically stable softmax."""
    exp_terms = [f"exp({logits_col}[{i}] - array_max({logits_col}))" for i in range(3)]
    return {
        name: expr(f"{term} / ({' + '.join(exp_terms)})")
        for name, term in zip(PROBABILITY_COLUMNS, exp_terms)
    }
