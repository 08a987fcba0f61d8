-- uses: sales
-- The sales with the third of the price range that each is in.
SELECT * EXCLUDE (lo, hi),
    CASE WHEN unit_price IS NULL OR lo = hi THEN 'medium'
        WHEN unit_price <= lo + (hi - lo) / 3 THEN 'low'
        WHEN unit_price <= lo + 2 * ((hi - lo) / 3) THEN 'medium'
        ELSE 'high' END AS price_band
FROM (SELECT *, min(unit_price) OVER () AS lo, max(unit_price) OVER () AS hi FROM sales)
