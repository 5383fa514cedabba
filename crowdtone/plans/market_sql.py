"""Reference DuckDB SQL for the queries in `market`."""

from crowdtone.plans.inputs_sql import TOTAL_SUMS, MODEL_MENTIONS, advice, sums, weight
from crowdtone.plans.scoring_sql import DAILY_ENTITY_SENTIMENT

_CLOSES = """
    SELECT company, trade_day, arg_max(close_price, price_no) AS price,
           row_number() OVER (PARTITION BY company ORDER BY trade_day) AS close_no
    FROM daily_prices WHERE isfinite(close_price) AND close_price > 0 GROUP BY company, trade_day"""

_SIGNALS = f"""
    SELECT day, company, {advice()} AS advice
    FROM (SELECT day, company, count(*) AS mentions, {sums(weight("epoch(day + 1)"))}
          FROM (SELECT *, DATE '2024-01-01' + unnest(range(30))::INTEGER AS day
                FROM ({MODEL_MENTIONS}) JOIN company_aliases ON lower(entity) = company_alias)
          WHERE (created_utc IS NULL OR isnan(created_utc) OR created_utc < epoch(day + 1))
            AND epoch(tagged_at) < epoch(day + 1)
          GROUP BY day, company)
    WHERE advice <> 'Insufficient'"""

ADVICE_BACKTEST = f"""
    WITH closes AS ({_CLOSES}),
    entered AS (
        SELECT *, unnest([1, 5, 20]) AS horizon,
               (SELECT min(close_no) FROM closes WHERE company = calls.company AND trade_day > day)
                   AS entry_no
        FROM ({_SIGNALS}) calls),
    priced AS (
        SELECT horizon, advice, day, sold.price / bought.price - 1 AS gain
        FROM entered
        LEFT JOIN closes bought ON bought.company = entered.company AND bought.close_no = entry_no
        LEFT JOIN closes sold
            ON sold.company = entered.company AND sold.close_no = entry_no + horizon)
    SELECT horizon, advice, count(day) AS calls, count(gain) AS priced, avg(gain) AS mean_return,
           avg((gain > 0)::INTEGER) AS up_share,
           (SELECT avg(gain) FROM priced WHERE horizon = grid.horizon) AS baseline_return
    FROM (SELECT *, unnest(['Buy', 'Hold', 'Sell']) AS advice
          FROM (SELECT unnest([1, 5, 20]) AS horizon)) grid
    LEFT JOIN priced USING (horizon, advice) GROUP BY horizon, advice"""

ADVICE_PORTFOLIO_JOB = f"""
    WITH closes AS ({_CLOSES}),
    periods AS (
        SELECT trade_day AS start_day, lead(trade_day) OVER (ORDER BY trade_day) AS end_day
        FROM (SELECT DISTINCT trade_day FROM closes)),
    moves AS (
        SELECT start_day, advice, later.price / earlier.price - 1 AS gain
        FROM periods JOIN closes earlier ON earlier.trade_day = start_day
        JOIN closes later ON later.trade_day = end_day AND later.company = earlier.company
        LEFT JOIN ({_SIGNALS}) calls ON calls.company = earlier.company AND day = start_day - 1),
    valued AS (
        SELECT *, product(1 + portfolio_return) OVER (ORDER BY start_day) AS value
        FROM (SELECT start_day, end_day, count(*) FILTER (advice = 'Buy') AS longs,
                     count(*) FILTER (advice = 'Sell') AS shorts,
                     sum(CASE advice WHEN 'Buy' THEN gain WHEN 'Sell' THEN -gain ELSE 0 END)
                         / greatest(longs + shorts, 1) AS portfolio_return,
                     avg(gain) AS market_return
              FROM periods LEFT JOIN moves USING (start_day)
              WHERE start_day BETWEEN '2024-01-02' AND '2024-01-31' AND end_day IS NOT NULL
              GROUP BY start_day, end_day))
    SELECT *, 1 - value / greatest(1, max(value) OVER (ORDER BY start_day)) AS drawdown
    FROM valued"""

TONE_PRICE_LEAD_LAG = f"""
    WITH tones AS (
        SELECT company, day, (positive - negative) / (positive + negative + neutral) AS tone
        FROM (SELECT company, day, {TOTAL_SUMS}
              FROM ({DAILY_ENTITY_SENTIMENT}) JOIN company_aliases ON lower(entity) = company_alias
              GROUP BY company, day)
        WHERE positive + negative + neutral >= 1e-9),
    moves AS (
        SELECT company, trade_day,
               price / lag(price) OVER (PARTITION BY company ORDER BY trade_day) - 1 AS gain
        FROM ({_CLOSES}))
    SELECT company, (trade_day - day)::INTEGER AS lag_days, count(*) AS pairs,
           if(max(tone) - min(tone) < 1e-9 OR max(gain) - min(gain) < 1e-9, NULL, corr(tone, gain))
               AS correlation
    FROM tones JOIN moves USING (company)
    WHERE abs(lag_days) <= 7 AND gain IS NOT NULL GROUP BY company, lag_days HAVING pairs >= 10"""
