-- uses: sales
-- The row of nulls keeps every pair in the result when the table is empty.
WITH cells AS (
    SELECT sale_id, name, x
    FROM (SELECT * FROM sales UNION ALL BY NAME SELECT 0 AS sale_id) UNPIVOT INCLUDE NULLS (
        x FOR name IN (unit_price, quantity, tax_5percent, total, cogs, gross_margin_percent, gross_income, rating,
            month, day_of_week, hour)
    )
)
SELECT a.name AS col_a, b.name AS col_b, count(a.x + b.x) AS n_pairs,
    CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
        THEN corr(a.x, b.x) END AS correlation
FROM cells AS a JOIN cells AS b USING (sale_id)
GROUP BY a.name, b.name
