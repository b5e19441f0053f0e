-- (expected return - short bill yield / 100) / standard deviation.
WITH rf AS (
    SELECT r.date,
           last_value(r.close IGNORE NULLS) OVER (PARTITION BY r.ticker ORDER BY r.date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100 AS rf
    FROM resampled AS r
    WHERE r.ticker IN (SELECT ticker FROM instruments WHERE role = 'risk_free_yield')
)
SELECT h.ticker, h.years, h.date, (h.expected_return - rf.rf) / NULLIF(h.stddev, 0) AS sharpe
FROM horizon_stats AS h LEFT JOIN rf USING (date)
