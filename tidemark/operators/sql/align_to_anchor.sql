-- Every ticker's calendar rows kept only on the anchor ticker's dates.
SELECT r.ticker, r.date, r.close, r.filled
FROM resampled AS r
WHERE r.date IN (SELECT date FROM resampled WHERE ticker = 'ORBT')
