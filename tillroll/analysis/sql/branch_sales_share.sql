SELECT *, 100 * total_sales / nullif(sum(total_sales) OVER (), 0) AS share_pct
FROM (SELECT branch, coalesce(sum(total), 0) AS total_sales FROM raw_sales WHERE branch IS NOT NULL GROUP BY ALL)
