-- uses: holiday_sales
SELECT table_name, n_rows, control_sum::DECIMAL(20, 2) AS control_sum
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS n_rows, coalesce(sum(stored_total), 0) AS control_sum FROM sales
    UNION ALL SELECT 'dim_time', count(DISTINCT day), count(DISTINCT day) FILTER (is_holiday) FROM holiday_sales
    UNION ALL SELECT 'dim_cities', count(DISTINCT city), NULL FROM sales
    UNION ALL SELECT 'dim_branches', count(DISTINCT branch), NULL FROM sales
    UNION ALL SELECT 'dim_customers', count(DISTINCT customer), NULL FROM sales
    UNION ALL SELECT 'dim_products', count(DISTINCT product_line), NULL FROM sales
    UNION ALL SELECT 'dim_payment_methods', count(DISTINCT payment), NULL FROM sales
)
