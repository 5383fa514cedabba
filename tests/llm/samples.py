"""Synthetic test documents."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crowdtone.llm.queries import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "  leading and trailing  ",
    "Ünïcödé ΚΈΡΔΟΣ İ 漢字 🦖 no break\x1cfile",
    "nul\x00inside \x00\x00 <s> </s><unk> <0x41>",
    "line\nline\r\nline\n\n \n \nline",
    "a" * 3_000,
    " " * 100 + "x" + " " * 37,
    "ha " * 2_000,
]

# These two texts collide under Spark's 32-bit hash. A collision is likely in any 100,000 texts.
HASH_COLLISION_TEXTS = [
    "This long sentence has well over fifty bytes, and the number 47512",
    "Short 190247",
]

_SYLLABLES = "ka lo mi ne su ta ri po é ü an the ing st ou".split()
_LEXICON = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        rng.choice(_LEXICON) + separator for separator in separators
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""

    def build_row(doc_id, text, source="web", lang="en"):
        return doc_id, text, lang, source, text and len(text) or 0

    df = spark.createDataFrame(
        [build_row(*row) for row in rows], TABLE_SCHEMAS["documents"]
    )
    return df.coalesce(num_partitions)
