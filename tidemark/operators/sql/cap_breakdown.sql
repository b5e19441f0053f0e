-- The latest gold market value split into its uses.
SELECT u.category, u.share_pct, c.market_cap
FROM (VALUES ('jewellery', 47.0), ('private_investment', 22.0), ('official_holdings', 17.0), ('other', 14.0))
    AS u(category, share_pct)
JOIN metal_caps_last AS c USING (category)
