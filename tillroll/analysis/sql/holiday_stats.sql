-- uses: holiday_sales
SELECT is_holiday, coalesce(sum(total), 0) AS total_sales,
    100 * coalesce(sum(total), 0) / nullif(sum(sum(total)) OVER (), 0) AS share_pct,
    avg(total) AS avg_transaction, count(DISTINCT invoice_id) AS transactions, sum(quantity)::BIGINT AS quantity,
    avg(rating) AS avg_rating
FROM holiday_sales
GROUP BY is_holiday
