-- uses: all_sales
SELECT branch, day AS sale_date, count(*) AS n_lines, count(DISTINCT invoice_id) AS transactions,
    coalesce(sum(total), 0) AS total_sales, sum(quantity)::BIGINT AS quantity, count(file_id) > 0 AS touched
FROM all_sales
WHERE branch IS NOT NULL AND day IS NOT NULL
GROUP BY branch, day
