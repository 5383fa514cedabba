"""Dictionary-based entity name matching.

A match is a literal, case-sensitive occurrence with no adjacent letter, number or underscore.
Matching is leftmost-longest, and matches never overlap.
"""

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, expr, size

from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.operators.lookups import (
    MAX_BROADCAST_ROWS,
    apply_per_distinct_text,
    collect_small_lookup,
)
from crowdtone.schemas import SPANS_TYPE

ARROW_SPANS = pa.list_(
    pa.struct({"text": pa.string(), "label": pa.string(), "start": pa.int32()})
)

# A token is a word (`str.isalnum` characters and underscores) or any other single character.
_TOKEN_PATTERN = re.compile(r"(\w+)|(.)", re.DOTALL)


def build_name_matcher(
    names: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds `entities`, the matches of `names` in the full `text`.

    `names` has columns `entity_name` and `label`. Each match contains the name as `text`, its
    `label`, and its `start` as a 1-based code point offset.

    A table that passes the size check is broadcast as an Aho-Corasick automaton, which avoids a
    shuffle and is several times faster than one JVM regex of all names. Larger tables use a join.
    """
    labels_by_name = collect_small_lookup(
        names, "entity_name", "label", max_broadcast_rows
    )
    if labels_by_name is None:
        return lambda posts: _match_by_join(posts, names)
    if not labels_by_name:
        return lambda posts: posts.withColumn("entities", array().cast(SPANS_TYPE))

    automaton = ahocorasick.Automaton()
    for name, label in labels_by_name.items():
        automaton.add_word(name, (len(name), name, label))
    automaton.make_automaton()
    broadcast_automaton = names.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf(SPANS_TYPE)
    def find_names(texts: pa.Array) -> pa.Array:
        matcher = broadcast_automaton.value
        encoded = texts.fill_null("").dictionary_encode()
        spans = [
            _find_matches(matcher, text) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(spans, ARROW_SPANS).take(encoded.indices)

    return lambda posts: posts.withColumn("entities", find_names("text"))


def _find_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, str, int]]:
    # Padding avoids bounds checks at either end of the text and makes offsets 1-based.
    padded = f" {text} "
    longest_by_start = {}
    for index, (length, name, label) in automaton.iter(text):
        match_start = index - length + 2
        match_end = index + 1
        before = padded[match_start - 1]
        after = padded[match_end + 1]
        if not (before.isalnum() or after.isalnum() or before == "_" or after == "_"):
            longest_by_start[match_start] = (name, label, match_end)
    matches, previous_end = [], 0
    for start in sorted(longest_by_start):
        if start > previous_end:
            name, label, previous_end = longest_by_start[start]
            matches.append((name, label, start))
    return matches


def _match_by_join(posts: DataFrame, names: DataFrame) -> DataFrame:
    matched = apply_per_distinct_text(
        posts.drop("entities"), lambda texts: _find_spans_by_join(texts, names)
    )
    return matched.withColumn("entities", coalesce("entities", array()))


def _tokenize(texts: pa.Array) -> pa.Array:
    tokens = [
        [
            (word or other, bool(word))
            for word, other in _TOKEN_PATTERN.findall(text or "")
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(
        tokens, pa.list_(pa.struct({"text": pa.string(), "is_word": pa.bool_()}))
    )


def _find_spans_by_join(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Tokenize texts and join their n-grams, up to the longest name's length, against `names`.

    Tokenization runs in Python so that word boundaries match those of the automaton path. The JVM
    uses a different Unicode version.
    """
    tokenize_udf = arrow_udf(_tokenize, "array<struct<text:string,is_word:boolean>>")
    max_tokens = names.agg(F.max(size(tokenize_udf("entity_name")))).first()[0] or 1
    tokenized = texts.select("text_key", tokenize_udf("text").alias("pieces"))
    candidates = (
        tokenized.selectExpr("*", "posexplode_outer(pieces) AS (place, piece)")
        .filter("place IS NOT NULL AND get(pieces, place - 1).is_word IS NOT TRUE")
        .selectExpr(
            "text_key", "place", f"slice(pieces, place + 1, {max_tokens + 1}) AS ahead"
        )
        .selectExpr(
            "*", f"explode(sequence(1, least(size(ahead), {max_tokens}))) AS width"
        )
        .filter("get(ahead, width).is_word IS NOT TRUE")
        .withColumn("entity_name", expr("array_join(slice(ahead, 1, width).text, '')"))
        .drop("ahead")
    )
    matches = (
        join_lookup_table(candidates, names, ["entity_name"])
        .groupBy("text_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, -width, width, entity_name, label)))"
            )
        )
        .toDF("text_key", "hits")
    )
    non_overlapping_sql = """
        aggregate(hits, slice(hits, 1, 1), (kept, hit) ->
            if(hit.place < element_at(kept, -1).place + element_at(kept, -1).width,
               kept, concat(kept, array(hit))))
    """
    return matches.join(tokenized, "text_key").selectExpr(
        "text_key",
        f"""transform({non_overlapping_sql}, hit -> named_struct(
            'text', hit.entity_name, 'label', hit.label,
            'start', length(array_join(slice(pieces, 1, hit.place).text, '')) + 1)) AS entities""",
    )
