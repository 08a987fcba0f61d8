-- uses: banded_sales
-- Each product line with the band of its first sale and its mean price as stored.
SELECT product_line,
    arg_min(price_band, sale_id) AS price_segment,
    try_cast(trunc(try_cast(favg(unit_price) AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS mean_price
FROM banded_sales
WHERE product_line IS NOT NULL
GROUP BY ALL
