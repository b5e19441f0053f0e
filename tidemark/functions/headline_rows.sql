-- The network summary as nine (heading, text) display rows per asset.
SELECT asset, CAST(h.position AS INTEGER) AS position, h.heading,
       CASE h.heading
           WHEN 'report_date' THEN strftime(report_date, '%Y-%m-%d')
           WHEN 'supply' THEN CASE WHEN supply IS NOT NULL THEN format('{:,.0f}', trunc(supply) + 0.0) END
           WHEN 'hashrate_7d' THEN CASE WHEN hashrate_7d IS NOT NULL THEN format('{:,.0f}', hashrate_7d) END
           WHEN 'difficulty' THEN CASE WHEN difficulty IS NOT NULL THEN format('{:,.0f}', difficulty) END
           WHEN 'retarget_height' THEN CASE WHEN retarget_height IS NOT NULL
                                            THEN format('{:,.0f}', CAST(retarget_height AS DOUBLE)) END
           WHEN 'difficulty_change_pct' THEN CASE WHEN difficulty_change_pct IS NOT NULL
                                                  THEN format('{:.2f}', difficulty_change_pct) || '%' END
           WHEN 'price' THEN CASE WHEN price IS NOT NULL THEN '$' || format('{:,.0f}', price) END
           WHEN 'market_cap' THEN CASE WHEN market_cap IS NOT NULL THEN '$' || format('{:,.0f}', market_cap) END
           ELSE CASE WHEN sats_per_dollar IS NOT NULL THEN format('{:,.0f}', sats_per_dollar) END
       END AS text
FROM summary_rows
CROSS JOIN (VALUES (1, 'report_date'), (2, 'supply'), (3, 'hashrate_7d'), (4, 'difficulty'), (5, 'retarget_height'),
                   (6, 'difficulty_change_pct'), (7, 'price'), (8, 'market_cap'), (9, 'sats_per_dollar'))
    AS h(position, heading)
