-- uses: holiday_sales
SELECT *, total_sales / nullif(n_days, 0) AS sales_per_day, transactions / nullif(n_days, 0) AS transactions_per_day,
    items_sold / nullif(n_days, 0) AS items_per_day
FROM (
    SELECT is_holiday, count(DISTINCT day) AS n_days, coalesce(sum(total), 0) AS total_sales,
        count(DISTINCT invoice_id) AS transactions, sum(quantity)::BIGINT AS items_sold, avg(rating) AS avg_rating
    FROM holiday_sales
    GROUP BY ALL
)
