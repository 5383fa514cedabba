"""Extract the main text of web pages, removing menus, ads, comments and other boilerplate."""

from collections.abc import Iterable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from crowdtone.llm.frames import text_udf, whole_text
from crowdtone.llm.pages.boosting import BoostedTrees, Boosting
from crowdtone.llm.pages.features import node_features
from crowdtone.llm.pages.forest import Forest
from crowdtone.llm.pages.layouts import generate_annotated_layouts

_DEFAULT_LAYOUT_COUNT = 2_500


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add `text`: the main text blocks of the full `html` in page order, joined by single spaces.

    Boosted trees score every node, and the best selection in which each node is consistent with
    its ancestors is kept. Pass a `model` from `fit_extractor` to override the default model.

    Null or empty pages, and pages without main text, yield an empty string. Rows are processed
    independently, without a shuffle, so duplicates are preserved. An existing `text` column is
    overwritten and other columns pass through. There is no limit on page length or nesting depth,
    and empty input produces empty output.
    """
    extract_udf = text_udf(
        partial(_extract_main_text_batch, model or default_extractor()), "string"
    )
    return pages.withColumn("text", extract_udf(whole_text("html")))


def fit_extractor(
    annotated_df: DataFrame,
    boosting: Boosting = Boosting(),
    max_pages: int = 500,
    max_page_bytes: int = 2**19,
) -> BoostedTrees:
    """Train an extractor on annotated pages with non-null `html` and `main_text`.

    Uses a deterministic sample of up to `max_pages` pages, each at most `max_page_bytes` in size.
    Raises `ValueError` if no page qualifies.
    """
    pages = annotated_df.select(
        *(make_valid_utf8(c).alias(c) for c in ("html", "main_text"))
    )
    eligible_df = pages.filter(
        f"octet_length(html) + octet_length(main_text) <= {max_page_bytes}"
    )
    if not (
        sample := eligible_df.orderBy(xxhash64("html", "main_text")).take(max_pages)
    ):
        raise ValueError("there is no annotated page to learn from")
    return _fit(sample, boosting)


@cache
def default_extractor() -> BoostedTrees:
    """Train a model on synthetic layouts, once per process, for users without annotated pages."""
    return _fit(generate_annotated_layouts(_DEFAULT_LAYOUT_COUNT), Boosting())


def _fit(
    annotated_pages: Iterable[tuple[str, str]], boosting: Boosting
) -> BoostedTrees:
    """Fit a model, labeling the blocks that match the main text and their ancestors as positive."""
    pages, main_texts = zip(*annotated_pages)
    forest = Forest(pages)
    is_main = np.zeros(len(forest.nodes), bool)
    for page_index, main_text in enumerate(main_texts):
        target_text = " ".join(main_text.split()) + " "
        pos = 0
        for node_id in range(*forest.offsets[page_index : page_index + 2]):
            if target_text.startswith(block := forest.nodes[node_id].text + " ", pos):
                is_main[node_id], pos = True, pos + len(block)
    return boosting.fit(node_features(forest), forest.upward(is_main, np.maximum))


def _extract_main_text_batch(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    forest = Forest(pages.to_pylist())
    selected_ids = np.flatnonzero(
        forest.decode(model.log_odds(node_features(forest))) & forest.is_text
    )
    blocks = [forest.nodes[node_id].text for node_id in selected_ids]
    bounds = selected_ids.searchsorted(forest.offsets)
    return pa.array(
        (" ".join(blocks[start:end]) for start, end in zip(bounds, bounds[1:])),
        pa.string(),
    )
