"""Temperature scaling (Guo et al., On Calibration of Modern Neural Networks, 2017)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import explode, expr, lit

from crowdtone.functions.tone import normalize_tone, valid_logits
from crowdtone.session import cached
from crowdtone.settings import TONES
from crowdtone.sinks.outputs import save_table

TEMPERATURE_RANGE = (0.05, 20.0)

# Clipping is safe: logits at least this far below the max have probability 0 at every temperature.
_LOGIT_FLOOR = -1e6


def calibrate_logits(tagged_posts: DataFrame, folder: str) -> DataFrame:
    """Fit the temperature that minimises log loss and write it to the one-row `temperature` table.

    The loss is convex in the inverse temperature (the `sharpness` column). A single-pass grid
    search brackets the minimum, then a few Newton steps refine it, using one aggregation each.
    """
    true_logit = f"logits[int(array_position(array{TONES}, tone)) - 1]"
    examples = (
        tagged_posts.select(
            valid_logits().alias("logits"), normalize_tone().alias("tone")
        )
        .dropna()
        .selectExpr(
            *(
                f"greatest(logits[{index}] - array_max(logits), {_LOGIT_FLOOR}D) AS {tone}"
                for index, tone in enumerate(TONES)
            ),
            # Halve before subtracting, because the difference of two finite logits can overflow.
            f"{true_logit} / 2 - array_max(logits) / 2 AS half_actual",
        )
    )
    with cached(examples):
        min_temp, max_temp = TEMPERATURE_RANGE
        grid = _compute_losses(
            examples, {1.0, *np.geomspace(1 / max_temp, 1 / min_temp, 12).tolist()}
        )
        post_count, metrics = 0, [None] * 3
        if grid:
            baseline = next(point for point in grid if point.sharpness == 1)
            best = _minimize_loss(examples, grid) if baseline.varies else baseline
            best = best if best.loss <= baseline.loss else baseline
            post_count, metrics = baseline.posts, [
                1 / best.sharpness,
                baseline.loss,
                best.loss,
            ]
    result = tagged_posts.sparkSession.range(1, numPartitions=1).select(
        lit(post_count).cast("bigint"),
        *(lit(metric).cast("double") for metric in metrics),
    )
    columns = ("posts", "temperature", "loss_before", "loss_after")
    return save_table(result.toDF(*columns), folder, "temperature")


def _minimize_loss(examples: DataFrame, grid: Sequence[Row]) -> Row:
    if grid[-1].slope <= 0:
        return grid[-1]
    if grid[0].slope >= 0:
        return grid[0]
    low, high = next(pair for pair in zip(grid, grid[1:]) if pair[1].slope > 0)
    point = low
    while point.slope != 0:
        candidate = (
            point.sharpness - point.slope / point.curvature
            if point.curvature > 0
            else 0.0
        )
        if (
            min(abs(candidate - point.sharpness), high.sharpness - low.sharpness)
            < 1e-11
        ):
            break
        if not low.sharpness < candidate < high.sharpness:
            candidate = (low.sharpness + high.sharpness) / 2
        (point,) = _compute_losses(examples, {candidate})
        low, high = (point, high) if point.slope < 0 else (low, point)
    return point


def _compute_losses(examples: DataFrame, inverse_temperatures: set[float]) -> list[Row]:
    """Return the mean loss and its first two derivatives at each inverse temperature.

    The result is empty if there are no examples.
    """

    def build_moment_sql(power: int) -> str:
        return " + ".join(
            f"exp(sharpness * {tone})" + f" * {tone}" * power for tone in TONES
        )

    losses = (
        examples.withColumn("sharpness", explode(lit(sorted(inverse_temperatures))))
        .selectExpr(
            "*", *(f"{build_moment_sql(power)} AS m{power}" for power in range(3))
        )
        .groupBy("sharpness")
        .agg(
            expr("count(*) AS posts"),
            expr(f"bool_or(least({', '.join(TONES)}) < 0) AS varies"),
            expr("avg(ln(m0) - 2 * sharpness * half_actual) AS loss"),
            expr("avg(m1 / m0 - 2 * half_actual) AS slope"),
            expr("avg(m2 / m0 - pow(m1 / m0, 2)) AS curvature"),
        )
    )
    return sorted(losses.collect())
