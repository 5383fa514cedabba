"""Backtest advice and sentiment against market prices.

All operators work on one row per company and day, so a company's window partition is bounded by
the number of days, regardless of its mention volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, greatest, lit, product

from crowdtone.operators.companies import DIGEST_TONES, match_companies
from crowdtone.operators.history import daily_additions, compute_daily_advice
from crowdtone.operators.totals import add_totals
from crowdtone.settings import AdviceRule, Weighting

HORIZONS = (1, 5, 20)

# Weights and differences below this threshold are treated as floating-point noise.
_EPSILON = 1e-9

_COMPANY_WINDOW = "OVER (PARTITION BY company ORDER BY trade_day)"


def get_closing_prices(prices: DataFrame) -> DataFrame:
    """Return the latest finite, positive price per `company` and `trade_day` as `close`."""
    valid_prices = prices.filter("close_price > 0 AND close_price < double('inf')")
    latest_close = expr("max_by(close_price, price_no) AS close")
    return valid_prices.groupBy("company", "trade_day").agg(latest_close)


def generate_company_signals(
    mentions: DataFrame,
    aliases: DataFrame,
    first_day: date,
    last_day: date,
    weighting: Weighting = Weighting(),
    rule: AdviceRule = AdviceRule(),
) -> DataFrame:
    """Return the Buy, Hold or Sell `advice` for each `company` as of the end of each `day`.

    To avoid look-ahead bias, a post counts only once it has been both created and labelled.
    """
    increments = daily_additions(
        mentions, first_day, last_day, weighting, "unix_seconds(tagged_at)"
    )
    company_increments = _aggregate_by_company(increments, aliases, "entered")
    daily_advice = compute_daily_advice(
        company_increments, "company", last_day, weighting, rule
    )
    return daily_advice.filter("advice <> 'Insufficient'").select(
        "day", "company", "advice"
    )


def compute_signal_returns(
    signals: DataFrame, closes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the entry, exit and forward return (`call_return`) per signal and `horizon`.

    The entry is the company's first close after the signal day, and the exit is `horizon` closes
    later. Unavailable values are null.
    """
    quote = "struct(trade_day, close)"
    exits = ", ".join(
        f"{horizon}, lead({quote}, {horizon}) {_COMPANY_WINDOW}" for horizon in horizons
    )
    trades = closes.selectExpr(
        "company",
        "trade_day AS day",
        f"struct({quote} AS entry, map({exits}) AS exits) AS trade",
    )
    # Forward as-of join: in descending date order a signal sorts before its same-day close, so the
    # last non-null trade is the first one after the signal day.
    as_of_window = "OVER (PARTITION BY company ORDER BY day DESC, advice NULLS LAST)"
    return (
        signals.unionByName(trades, allowMissingColumns=True)
        .withColumn("trade", expr(f"last(trade, true) {as_of_window}"))
        .filter("advice IS NOT NULL")
        .withColumn("horizon", explode(lit(list(horizons))))
        .selectExpr(
            *signals.columns,
            "horizon",
            "trade.entry.trade_day AS entry_day",
            "trade.entry.close AS entry_price",
            "trade.exits[horizon].trade_day AS exit_day",
            "trade.exits[horizon].close AS exit_price",
            "exit_price / entry_price - 1 AS call_return",
        )
    )


def summarize_backtest(
    signal_returns: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarize signal returns per horizon and advice, including combinations with no signals."""
    placeholders = (
        signal_returns.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(horizons))).alias("horizon"))
        .withColumn("advice", explode(lit(list(DIGEST_TONES))))
    )
    stats = (
        signal_returns.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("horizon", "advice")
        .agg(
            expr("count(company) AS calls"),
            expr("count(call_return) AS priced"),
            expr("sum(call_return) AS gained"),
            expr("avg(int(call_return > 0)) AS up_share"),
        )
    )
    horizon_window = "OVER (PARTITION BY horizon)"
    return stats.selectExpr(
        "horizon",
        "advice",
        "calls",
        "priced",
        "try_divide(gained, priced) AS mean_return",
        "up_share",
        f"try_divide(sum(gained) {horizon_window}, sum(priced) {horizon_window}) AS baseline_return",
    )


def build_trading_periods(
    closes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Pair each trading day in the date range (`start_day`) with the next one (`end_day`)."""
    days = closes.filter(f"trade_day >= DATE'{first_day}'").selectExpr(
        "sort_array(collect_set(trade_day)) AS days"
    )
    pairs = (
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (start_day, end_day)"
    )
    return days.selectExpr(pairs).filter(
        f"start_day <= DATE'{last_day}' AND end_day IS NOT NULL"
    )


def compute_period_holdings(
    signals: DataFrame, closes: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute `period_return` for each company with a closing price on both days of a period.

    `side` is long if the previous day's signal was Buy, short if it was Sell, and otherwise null.
    """
    returns = closes.selectExpr(
        "company",
        "trade_day AS start_day",
        f"lead(trade_day) {_COMPANY_WINDOW} AS end_day",
        f"lead(close) {_COMPANY_WINDOW} / close - 1 AS period_return",
    )
    sides = signals.selectExpr(
        "company",
        "day + 1 AS start_day",
        "map('Buy', 'long', 'Sell', 'short')[advice] AS side",
    )
    period_returns = returns.join(broadcast(periods), ["start_day", "end_day"])
    return period_returns.join(sides, ["company", "start_day"], "left")


def compute_portfolio_history(holdings: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute equal-weighted portfolio performance and the mean market return per period."""
    position_return = (
        "CASE side WHEN 'long' THEN period_return WHEN 'short' THEN -period_return END"
    )
    returns = (
        holdings.unionByName(periods, allowMissingColumns=True)
        .groupBy("start_day", "end_day")
        .agg(
            expr("count_if(side = 'long') AS longs"),
            expr("count_if(side = 'short') AS shorts"),
            expr(f"coalesce(avg({position_return}), 0D) AS portfolio_return"),
            expr("avg(period_return) AS market_return"),
        )
    )
    window = Window.orderBy("start_day")
    equity_curve = returns.withColumn(
        "value", product(1 + col("portfolio_return")).over(window)
    )
    peak = greatest(F.max("value").over(window), lit(1.0))
    return equity_curve.withColumn("drawdown", 1 - col("value") / peak)


def compute_lead_lag_correlation(
    daily_totals: DataFrame,
    aliases: DataFrame,
    closes: DataFrame,
    max_lag: int = 7,
    min_pairs: int = 10,
) -> DataFrame:
    """Correlate each company's daily net tone with its return `lag_days` calendar days later.

    `daily_totals` is keyed by `day` and `entity`. `correlation` is null if either series is
    constant.
    """
    tones = (
        _aggregate_by_company(daily_totals, aliases, "day")
        .withColumn("weight", expr("positive + negative + neutral"))
        .filter(f"weight >= {_EPSILON}D")
        .selectExpr(
            "company",
            "(positive - negative) / weight AS tone",
            f"posexplode(sequence(day - {max_lag}, day + {max_lag})) AS (step, trade_day)",
        )
    )
    returns = closes.selectExpr(
        "company", "trade_day", f"close / lag(close) {_COMPANY_WINDOW} - 1 AS move"
    )
    has_variance = f"least(max(tone) - min(tone), max(move) - min(move)) >= {_EPSILON}D"
    pearson = "try_divide(covar_pop(tone, move), stddev_pop(tone) * stddev_pop(move))"
    return (
        tones.join(returns.filter("move IS NOT NULL"), ["company", "trade_day"])
        .groupBy("company", expr(f"step - {max_lag} AS lag_days"))
        .agg(
            expr("count(*) AS pairs"),
            expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
        .filter(f"pairs >= {min_pairs}")
    )


def _aggregate_by_company(
    totals: DataFrame, aliases: DataFrame, day_col: str
) -> DataFrame:
    matched = match_companies(totals, aliases).filter("company IS NOT NULL")
    return add_totals(matched, [day_col, "company"])
