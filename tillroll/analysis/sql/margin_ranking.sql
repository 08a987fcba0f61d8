SELECT row_number() OVER (ORDER BY round(margin_pct, 6) DESC NULLS LAST, product_line)::INT AS place, *
FROM (
    SELECT *, CASE WHEN round(total_sales, 4) != 0 THEN 100 * gross_income / total_sales END AS margin_pct
    FROM (
        SELECT product_line, coalesce(sum(total), 0) AS total_sales, coalesce(sum(gross_income), 0) AS gross_income
        FROM raw_sales
        WHERE product_line IS NOT NULL
        GROUP BY ALL
    )
)
