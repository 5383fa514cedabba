"""Classify post tone using a sentiment lexicon or model logits."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, expr

from crowdtone.functions.text import WORD_CHARACTERS
from crowdtone.functions.tone import (
    polarity_to_logits,
    softmax,
    top_label,
    valid_logits,
)
from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.operators.lookups import (
    MAX_BROADCAST_ROWS,
    apply_per_distinct_text,
    collect_small_lookup,
)

# Pretrained tone models truncate at 512 tokens. The lexicon scores as many words for comparability.
TONE_WINDOW = 512

_POLARITY_SIGNS = {"positive": 1, "negative": -1}


def tone_from_logits(posts: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add three class probabilities and the most probable `label`; all null for invalid logits."""
    return (
        posts.withColumn("_logits", valid_logits(logits_col))
        .withColumns({**softmax("_logits"), "label": top_label("_logits")})
        .drop("_logits")
    )


def build_lexicon_classifier(
    lexicon: DataFrame,
    max_words: int | None = TONE_WINDOW,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds `balance`, `label` and three class probabilities from `text`.

    `lexicon` has columns `word` and `polarity`. `balance` is positive minus negative matches in
    the first `max_words` words (all words if None), and its sign determines the label.

    A lexicon that passes the size check is broadcast and matched with Arrow kernels, which
    tokenize several times faster than JVM regexes. Larger lexicons use a join.
    """
    polarity_by_word = collect_small_lookup(
        lexicon, "word", "polarity", max_broadcast_rows
    )
    if polarity_by_word is None:
        return lambda posts: _classify_from_balance(
            _compute_balance_by_join(posts, lexicon, max_words)
        )

    vocabulary = pa.array(polarity_by_word.keys(), pa.string())
    signs = np.array(
        [_POLARITY_SIGNS.get(polarity, 0) for polarity in polarity_by_word.values()]
        + [0]
    )
    broadcast_lexicon = lexicon.sparkSession.sparkContext.broadcast((vocabulary, signs))

    @arrow_udf("int")
    def word_balance(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").dictionary_encode()
        return _compute_balances(
            encoded.dictionary, *broadcast_lexicon.value, max_words
        ).take(encoded.indices)

    return lambda posts: _classify_from_balance(
        posts.withColumn("balance", word_balance("text"))
    )


def _tokenize_words(texts: pa.Array, max_words: int | None) -> pa.ListArray:
    """Return the first `max_words` words of each text, lowercased.

    Shared by the broadcast and join paths.
    """
    cleaned = pc.replace_substring_regex(texts, f"[^{WORD_CHARACTERS} ]+", " ")
    tokenized = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(cleaned))
    )
    if max_words is not None:
        tokenized = pc.list_slice(tokenized, 0, max_words)
    # Arrow lowercases one code point at a time, which is wrong for a final sigma or a dotted I.
    words = tokenized.flatten()
    non_ascii_mask = pc.invert(pc.string_is_ascii(words))
    encoded = words.filter(non_ascii_mask).dictionary_encode()
    lowercased = pa.array(
        [word.lower() for word in encoded.dictionary.to_pylist()], words.type
    )
    words = pc.replace_with_mask(
        words, non_ascii_mask, lowercased.take(encoded.indices)
    )
    return pa.ListArray.from_arrays(tokenized.offsets, words)


def _compute_balances(
    texts: pa.Array, vocabulary: pa.Array, signs: np.ndarray, max_words: int | None
) -> pa.Array:
    """Sum word polarities per text. The last entry of `signs` is for out-of-vocabulary words."""
    tokenized = _tokenize_words(texts, max_words)
    vocab_indices = (
        pc.index_in(tokenized.flatten(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    prefix_sums = np.concatenate([[0], np.cumsum(signs[vocab_indices])])
    return pa.array(np.diff(prefix_sums[tokenized.offsets.to_numpy()]), pa.int32())


def _compute_balance_by_join(
    posts: DataFrame, lexicon: DataFrame, max_words: int | None
) -> DataFrame:
    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return _tokenize_words(texts.fill_null(""), max_words)

    balance_sql = "int(count_if(polarity = 'positive') - count_if(polarity = 'negative')) AS balance"

    def compute_text_balances(texts: DataFrame) -> DataFrame:
        words = texts.select("text_key", explode_outer(tokenize("text")).alias("word"))
        matches = join_lookup_table(words, lexicon.filter("word <> ''"), ["word"])
        return matches.groupBy("text_key").agg(expr(balance_sql))

    return apply_per_distinct_text(posts.drop("balance"), compute_text_balances).fillna(
        {"balance": 0}
    )


def _classify_from_balance(posts: DataFrame) -> DataFrame:
    return (
        posts.withColumn("_logits", polarity_to_logits())
        .withColumns({"label": top_label("_logits"), **softmax("_logits")})
        .drop("_logits")
    )
