"""Jobs that backtest advice against historical prices and save the underlying trades."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from crowdtone.operators import market
from crowdtone.session import materialize
from crowdtone.sinks.outputs import save_table


def run_backtest(
    signals: DataFrame,
    prices: DataFrame,
    folder: str,
    horizons: Sequence[int] = market.HORIZONS,
) -> DataFrame:
    """Write each signal's entry, exits and returns to `calls`, and return a summary by advice."""
    returns = market.compute_signal_returns(
        signals, market.get_closing_prices(prices), horizons
    )
    return market.summarize_backtest(save_table(returns, folder, "calls"), horizons)


def run_portfolio(
    signals: DataFrame, prices: DataFrame, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Trade the date range's signals a day later, write `positions` and return portfolio values."""
    closes = materialize(market.get_closing_prices(prices))
    delay = timedelta(days=1)
    periods = market.build_trading_periods(closes, first_day + delay, last_day + delay)
    holdings = materialize(market.compute_period_holdings(signals, closes, periods))
    save_table(holdings.filter("side IS NOT NULL"), folder, "positions")
    return market.compute_portfolio_history(holdings, periods)
