-- Gold and silver market value on each metal's last date, and gold split by use.
WITH mc AS (
    SELECT m.metal, r.date, m.ounces * r.close AS market_cap
    FROM resampled AS r
    JOIN instruments AS i ON i.ticker = r.ticker
    JOIN (VALUES ('gold', 'gold', 5.63e9), ('silver', 'silver', 2.84e10)) AS m(metal, role, ounces) ON m.role = i.role
),
last_ AS (SELECT metal, arg_max_null(market_cap, date) AS market_cap FROM mc GROUP BY metal)
SELECT metal AS category, market_cap FROM last_
UNION ALL
SELECT u.category, (SELECT market_cap FROM last_ WHERE metal = 'gold') * u.share_pct / 100
FROM (VALUES ('jewellery', 47.0), ('private_investment', 22.0), ('official_holdings', 17.0), ('other', 14.0))
    AS u(category, share_pct)
