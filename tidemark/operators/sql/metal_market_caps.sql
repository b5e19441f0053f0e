-- Market value of above-ground gold and silver from the futures closes.
SELECT m.metal, r.date, r.close, m.ounces * r.close AS market_cap
FROM resampled AS r
JOIN instruments AS i ON i.ticker = r.ticker
JOIN (VALUES ('gold', 'gold', 5.63e9), ('silver', 'silver', 2.84e10)) AS m(metal, role, ounces) ON m.role = i.role
