SELECT *, 100 * total_sales / nullif(sum(total_sales) OVER (), 0) AS share_pct
FROM (
    SELECT row_number() OVER (ORDER BY round(coalesce(sum(total), 0), 4) DESC, product_line)::INT AS place,
        product_line, coalesce(sum(total), 0) AS total_sales
    FROM raw_sales
    WHERE product_line IS NOT NULL
    GROUP BY product_line
)
WHERE place <= 5
