-- Every series' value on the report date.
SELECT asset, series, value FROM onchain_long WHERE date = DATE '2024-12-31'
