-- uses: sales
SELECT branch, day_of_week, hour, count(DISTINCT invoice_id) AS transactions, coalesce(sum(total), 0) AS total_sales,
    avg(rating) AS avg_rating
FROM sales
WHERE branch IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
