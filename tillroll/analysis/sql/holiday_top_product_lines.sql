-- uses: holiday_sales
SELECT *, 100 * total_sales / nullif(sum(total_sales) OVER (PARTITION BY holiday_name), 0) AS share_pct
FROM (
    SELECT holiday_name,
        row_number() OVER (PARTITION BY holiday_name ORDER BY round(coalesce(sum(total), 0), 4) DESC, product_line)::INT
            AS place,
        product_line, coalesce(sum(total), 0) AS total_sales
    FROM holiday_sales
    WHERE holiday_name IS NOT NULL AND product_line IS NOT NULL
    GROUP BY holiday_name, product_line
)
WHERE place <= 5
