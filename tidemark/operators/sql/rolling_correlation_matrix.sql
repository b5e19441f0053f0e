-- Pearson correlation of every pair of role tickers over their last n usable dates, n in 7, 30, 90, 365.
WITH paired AS (
    SELECT a.date, a.ticker AS ticker_a, b.ticker AS ticker_b, a.close AS x, b.close AS y
    FROM complete_rows AS a JOIN complete_rows AS b ON a.date = b.date AND a.ticker < b.ticker
),
w AS (
    SELECT date, ticker_a, ticker_b,
           count(x) OVER w7 AS c7, covar_samp(x, y) OVER w7 AS v7, stddev_samp(x) OVER w7 AS sx7, stddev_samp(y) OVER w7 AS sy7,
           min(x) OVER w7 = max(x) OVER w7 OR min(y) OVER w7 = max(y) OVER w7 AS f7,
           count(x) OVER w30 AS c30, covar_samp(x, y) OVER w30 AS v30, stddev_samp(x) OVER w30 AS sx30, stddev_samp(y) OVER w30 AS sy30,
           min(x) OVER w30 = max(x) OVER w30 OR min(y) OVER w30 = max(y) OVER w30 AS f30,
           count(x) OVER w90 AS c90, covar_samp(x, y) OVER w90 AS v90, stddev_samp(x) OVER w90 AS sx90, stddev_samp(y) OVER w90 AS sy90,
           min(x) OVER w90 = max(x) OVER w90 OR min(y) OVER w90 = max(y) OVER w90 AS f90,
           count(x) OVER w365 AS c365, covar_samp(x, y) OVER w365 AS v365, stddev_samp(x) OVER w365 AS sx365,
           stddev_samp(y) OVER w365 AS sy365,
           min(x) OVER w365 = max(x) OVER w365 OR min(y) OVER w365 = max(y) OVER w365 AS f365
    FROM paired
    WINDOW w7 AS (PARTITION BY ticker_a, ticker_b ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY ticker_a, ticker_b ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w90 AS (PARTITION BY ticker_a, ticker_b ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
           w365 AS (PARTITION BY ticker_a, ticker_b ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
)
SELECT date, ticker_a, ticker_b, 7 AS window,
       CASE WHEN c7 = 7 AND NOT f7 THEN greatest(-1.0, least(1.0, v7 / (sx7 * sy7))) END AS corr FROM w
UNION ALL
SELECT date, ticker_a, ticker_b, 30,
       CASE WHEN c30 = 30 AND NOT f30 THEN greatest(-1.0, least(1.0, v30 / (sx30 * sy30))) END FROM w
UNION ALL
SELECT date, ticker_a, ticker_b, 90,
       CASE WHEN c90 = 90 AND NOT f90 THEN greatest(-1.0, least(1.0, v90 / (sx90 * sy90))) END FROM w
UNION ALL
SELECT date, ticker_a, ticker_b, 365,
       CASE WHEN c365 = 365 AND NOT f365 THEN greatest(-1.0, least(1.0, v365 / (sx365 * sy365))) END FROM w
