WITH grid AS (
    SELECT customer_type, unnest((SELECT list(DISTINCT gender) FROM raw_sales WHERE gender IS NOT NULL)) AS gender
    FROM (SELECT DISTINCT customer_type FROM raw_sales WHERE customer_type IS NOT NULL)
)
SELECT customer_type, gender, count(DISTINCT invoice_id) AS transactions, coalesce(sum(total), 0) AS total_sales,
    avg(rating) AS avg_rating
FROM grid LEFT JOIN raw_sales USING (customer_type, gender)
GROUP BY ALL
