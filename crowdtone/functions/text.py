"""Column expressions to clean and tokenise post text and extract organisations from entity spans."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
)

# Unicode whitespace and the separators U+001C to U+001F. Spark's `trim` only removes spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Body of a regex character class for word characters, valid in both Java and RE2.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def concat_title_body(title_col: str = "title", body_col: str = "selftext") -> Column:
    """Concatenate title and body with a space, treating nulls as empty strings."""
    return expr(f"concat(coalesce({title_col}, ''), ' ', coalesce({body_col}, ''))")


def combined_text(title_col: str = "title", body_col: str = "selftext") -> Column:
    """Return the text to analyse: title and body, concatenated and stripped."""
    return strip(concat_title_body(title_col, body_col))


def words(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, numbers and underscores, preserving order."""
    tokens = regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def project_spans(entities_col: str = "entities") -> Column:
    """Keep only the `text` and `label` of each span."""
    return expr(
        f"transform({entities_col}, span -> struct(span.text AS text, span.label AS label))"
    )


def org_names_or_null(entities_col: str = "entities") -> Column:
    """Map each span to its stripped text if it is an organisation, otherwise to null."""
    texts = expr(
        f"transform({entities_col}, span -> if(span.label = 'ORG', span.text, NULL))"
    )
    return transform(texts, lambda text: strip(text))


def distinct_orgs(entities_col: str = "entities") -> Column:
    """Return the distinct organisation names in the spans, sorted by code point; never null."""
    names = array_except(org_names_or_null(entities_col), expr("array('', NULL)"))
    return coalesce(sort_array(names), array())
