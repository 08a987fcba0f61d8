SELECT customer_type, gender, count(DISTINCT invoice_id) AS transactions, coalesce(sum(total), 0) AS total_sales,
    avg(rating) AS avg_rating
FROM raw_sales
WHERE customer_type IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
