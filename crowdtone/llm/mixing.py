"""Mix sources to target weights, keeping the proportions uniform across the training order.

Each source is shuffled, concatenated and split into blocks with a fixed word count. The output is
a sequence of slots, one per block. Slots are assigned to sources by mapping a golden-ratio
low-discrepancy sequence onto the sources' cumulative weight ranges. A source's slots are therefore
evenly spaced, and its n-th slot holds its n-th block.

A single source may dominate the corpus. To avoid skew, each source (keyed by `stream`) is split
into buckets (`shelf`), and running sums are computed within buckets and over bucket subtotals.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from crowdtone.llm.frames import temp_column_name
from crowdtone.operators.ordering import first_per_key, with_position, with_running_sums
from crowdtone.session import materialize_as_table, get_shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Bin size, in points, for the range join between slots and sources.
_CELL_SIZE = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mix of `budget` times the corpus word count, in blocks of `block_words`.

    No source is read more than `max_epochs` times. `seed` seeds the shuffle.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "max_epochs and block_words must be positive, and budget not negative"
            )


class SourceMix:
    """A source-weighted mix of documents with `doc_id`, `source` and `text` columns.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get zero weight,
    or a sequence that is cycled over the sources in code point order. A null source is treated as
    a regular source and sorts last. Words are delimited by ASCII whitespace, and null text has zero
    words. Rows are deduplicated on id, source and text. Results depend only on those three columns,
    so reruns are deterministic and other columns may have any name. Long texts span multiple
    blocks, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        config: MixtureConfig = MixtureConfig(),
    ) -> None:
        self._docs, self._mixture = docs, config
        self._shelves = 4 * get_shuffle_partitions(docs.sparkSession)
        word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
            "long"
        )
        self._sizes = materialize_as_table(
            docs.select(
                _document_key().alias("document"), word_count.alias("size")
            ).distinct()
        ).withColumn("stream", array("document.source"))
        self._sources = materialize_as_table(self._with_targets(weights))

    def targets(self) -> DataFrame:
        """Return each `source` with its `source_size` in words, `weight` and `target`."""
        return self._sources.selectExpr(
            "stream[0] AS source", "source_size", "weight", "target"
        )

    def schedule(self) -> DataFrame:
        """Return the training schedule, whose order is `slot`, then `place` within the block.

        Each row is a span of `words` words from `doc_id` and `source`, starting at `first_word`.
        """
        return self._pieces().select(
            "slot",
            "place",
            "document.doc_id",
            "document.source",
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each document's `size`, words `taken`, and its source's `source_size` and `target`.

        For each source, `taken` sums to the rounded target.
        """
        spans_df = self._pieces().selectExpr("document", "0L AS size", "words")
        sizes_df = self._sizes.selectExpr("document", "size", "0L AS words")
        by_document = spans_df.union(sizes_df).groupBy("document")
        usage_df = by_document.agg(
            F.max("size").alias("size"), F.sum("words").alias("taken")
        )
        bucket = self._shelf(xxhash64("document")).alias("shelf")
        buckets_df = (
            self._sizes.select("stream", bucket)
            .distinct()
            .join(self._sources, "stream")
        )
        return (
            usage_df.select("*", array("document.source").alias("stream"), bucket)
            .join(buckets_df, ["stream", "shelf"])
            .select("document.doc_id", "size", "source_size", "target", "taken")
        )

    def documents(self) -> DataFrame:
        """Return each document's input row once for every time it is sampled.

        The document that crosses its source's target is truncated at the target.
        """
        key_col = temp_column_name()
        row_col = temp_column_name()
        samples_col = temp_column_name()
        samples_df = (
            self._pieces()
            .groupBy("document", "size", "epoch")
            .agg(F.sum("words").alias("n"))
            .groupBy(col("document").alias(key_col))
            .agg(collect_list(struct("n", "size")).alias(samples_col))
        )
        keyed_df = self._docs.select(
            _document_key().alias(key_col), struct("*").alias(row_col)
        )
        mixed_df = (
            first_per_key(keyed_df, key_col, key_col)
            .join(samples_df, key_col)
            .select(row_col, inline(samples_col))
        )
        text = col(row_col)["text"]
        spaced_words = regexp_extract_all(
            text, lit(rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"), 0
        )
        truncated_text = array_join(F.slice(spaced_words, 1, col("n").cast("int")), "")
        output_text = when(col("n") < col("size"), truncated_text).otherwise(text)
        return mixed_df.select(
            col(row_col).withField("text", output_text).alias(row_col)
        ).select(f"{row_col}.*")

    def _with_targets(self, weights: DataFrame | Sequence[float]) -> DataFrame:
        """Allocate the budget by weight, redistributing the shortfall of exhausted sources."""
        sources_df = self._sizes.groupBy("stream").agg(
            F.sum("size").alias("source_size")
        )
        if isinstance(weights, DataFrame):
            valid_weights_df = weights.filter("weight > 0 AND weight < double('inf')")
            by_source = valid_weights_df.groupBy(array("source").alias("stream"))
            weighted_df = sources_df.join(
                by_source.agg(F.max("weight").alias("weight")), "stream", "left"
            )
            sources_df, weight = materialize_as_table(weighted_df), coalesce(
                "weight", lit(0)
            )
        else:
            sources_df = with_position(sources_df, [col("stream")[0].asc_nulls_last()])
            weight_array = lit([float(weight) for weight in weights])
            weight = weight_array[((col("position") - 1) % len(weights)).cast("int")]
        sources_df = sources_df.select(
            "stream", "source_size", weight.cast("double").alias("weight")
        )

        # Water-filling: raise `scale` (words per unit of weight) until no more sources hit capacity.
        capacity = f"{self._mixture.max_epochs} * source_size"
        scale = 0.0
        while True:
            is_exhausted = f"{scale!r}D * weight >= {capacity}"
            remaining_budget = f"{self._mixture.budget}D * sum(source_size) - sum(if({is_exhausted}, {capacity}, 0))"
            active_weight = f"sum(if({is_exhausted}, 0, weight))"
            (next_scale,) = sources_df.selectExpr(
                f"try_divide({remaining_budget}, {active_weight})"
            ).first()
            if next_scale is None or next_scale <= scale:
                return sources_df.selectExpr(
                    "*", f"least({scale!r}D * weight, {capacity}) AS target"
                )
            scale = next_scale

    def _pieces(self) -> DataFrame:
        """Join each slot to the document spans that make up its block."""
        block_size = self._mixture.block_words
        blocks_expr = f"explode(sequence(start div {block_size}, (end - 1) div {block_size})) AS block"
        span_start = f"greatest(start, block * {block_size})"
        span_end = f"least(end, (block + 1) * {block_size})"
        return (
            self._streams()
            .selectExpr("*", blocks_expr)
            .join(self._slots(), ["stream", "block"])
            .selectExpr(
                "slot",
                f"{span_start} - block * {block_size} AS place",
                "document",
                "size",
                "epoch",
                f"{span_start} - start AS first_word",
                f"{span_end} - {span_start} AS words",
            )
        )

    def _streams(self) -> DataFrame:
        """Assign word offsets to each source's documents up to its target, reshuffling per epoch."""
        doc_epochs_df = self._sizes.filter("size > 0").selectExpr(
            "*", f"explode(sequence(0, {self._mixture.max_epochs - 1})) AS epoch"
        )
        sort_key = xxhash64("document", "epoch", lit(self._mixture.seed))
        bucketed_df = doc_epochs_df.withColumn(
            "shelf", col("epoch") * self._shelves + self._shelf(sort_key)
        )
        quotas_df = self._sources.selectExpr("stream", "bigint(round(target)) AS quota")
        offsets_df = (
            _bucket_offsets(bucketed_df)
            .join(quotas_df, "stream")
            .filter("shelf_start < quota")
        )
        selected_df = _with_start_offset(
            bucketed_df, offsets_df, [sort_key, "document"]
        ).filter("start < quota")
        return selected_df.withColumn("end", expr("least(start + size, quota)"))

    def _slots(self) -> DataFrame:
        """Assign each `slot` to a source, with its rank among that source's slots as `block`."""
        block_count_expr = (
            f"ceil(round(target) / {self._mixture.block_words}) AS blocks"
        )
        # Running sums are per key, so use the constant key `circle` to sum across all sources.
        block_counts_df = self._sources.selectExpr(
            "stream", "size(stream) AS circle", block_count_expr
        )
        (num_slots,) = block_counts_df.selectExpr("coalesce(sum(blocks), 0)").first()
        ranges_df = with_running_sums(
            block_counts_df.filter("blocks > 0"), "circle", "stream", ["blocks"]
        )
        cells_expr = f"explode(sequence(before_blocks div {_CELL_SIZE}, (after_blocks - 1) div {_CELL_SIZE}))"
        point_expr = f"bigint(CAST(id AS decimal(19)) * {golden_stride(num_slots)}L % {num_slots or 1}L)"
        slots_df = (
            self._docs.sparkSession.range(num_slots)
            .selectExpr(
                "id AS slot",
                f"{point_expr} AS point",
                f"{point_expr} div {_CELL_SIZE} AS cell",
            )
            .join(ranges_df.withColumn("cell", expr(cells_expr)), "cell")
            .filter("point >= before_blocks AND point < after_blocks")
            .selectExpr(
                "stream",
                "slot",
                "1L AS size",
                f"slot div {num_slots // self._shelves + 1} AS shelf",
            )
        )
        ranked_df = _with_start_offset(slots_df, _bucket_offsets(slots_df), ["slot"])
        return ranked_df.selectExpr("slot", "stream", "start AS block")

    def _shelf(self, hash_value: Column) -> Column:
        """Map a hash to a range bucket. The bucket count does not affect the sort order."""
        return shiftright(shiftrightunsigned(hash_value, 40) * self._shelves, 24)


def golden_stride(num_points: int) -> int:
    """Return a stride near `num_points` / golden ratio that visits each point exactly once.

    Smaller terms in the continued fraction of `num_points / stride` give more even spacing.
    """

    def sum_partial_quotients(stride: int) -> int:
        dividend, total = num_points, 0
        while stride:
            dividend, stride, total = (
                stride,
                dividend % stride,
                total + dividend // stride,
            )
        return total

    ideal = round(num_points * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 200), ideal + 200), key=lambda step: abs(step - ideal)
    )
    return min(
        (step for step in candidates if math.gcd(step, num_points) == 1),
        key=sum_partial_quotients,
    )


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("version"))


def _bucket_offsets(df: DataFrame) -> DataFrame:
    """Sum `size` over each source's preceding buckets. The per-source window sees only subtotals."""
    subtotals_df = df.groupBy("stream", "shelf").agg(F.sum("size").alias("size"))
    offset_expr = "sum(size) OVER (PARTITION BY stream ORDER BY shelf) - size"
    return subtotals_df.selectExpr("stream", "shelf", f"{offset_expr} AS shelf_start")


def _with_start_offset(
    df: DataFrame, offsets_df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Add `start`, the sum of `size` over the source's preceding rows, using per-bucket windows."""
    running_sum = F.sum("size").over(
        Window.partitionBy("stream", "shelf").orderBy(*order)
    )
    joined_df = df.join(offsets_df, ["stream", "shelf"])
    return joined_df.withColumn("start", col("shelf_start") + running_sum - col("size"))
