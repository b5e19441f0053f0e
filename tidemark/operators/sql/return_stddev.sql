-- Rolling standard deviation of daily returns scaled by the square root of the window length.
SELECT ticker, years, date, stddev FROM horizon_stats
