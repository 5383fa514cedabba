"""Queries that evaluate the forum's advice and tone against market prices."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.backtests import run_backtest, run_portfolio
from crowdtone.operators import market
from crowdtone.operators.history import daily_sentiment
from crowdtone.plans import inputs
from crowdtone.session import work_folder
from crowdtone.sources.tables import read_table


def advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each company's daily advice against its forward close-to-close returns."""
    prices = read_table(spark, data_dir, "daily_prices")
    return run_backtest(
        _load_signals(spark, data_dir), prices, work_folder(spark, "backtest")
    )


def advice_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a portfolio that follows the daily advice, long on Buy and short on Sell."""
    prices = read_table(spark, data_dir, "daily_prices")
    output_dir = work_folder(spark, "portfolio")
    return run_portfolio(
        _load_signals(spark, data_dir),
        prices,
        output_dir,
        inputs.FIRST_DAY,
        inputs.LAST_DAY,
    )


def tone_price_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between tone and price returns for each company."""
    return market.compute_lead_lag_correlation(
        daily_sentiment(
            inputs.load_all_posts(spark, data_dir),
            inputs.load_rule_based_scorer(spark, data_dir),
        ),
        read_table(spark, data_dir, "company_aliases"),
        market.get_closing_prices(read_table(spark, data_dir, "daily_prices")),
    )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = inputs.load_model_mentions(spark, data_dir)
    aliases = read_table(spark, data_dir, "company_aliases")
    return market.generate_company_signals(
        mentions, aliases, inputs.FIRST_DAY, inputs.LAST_DAY
    )
