-- uses: invoice_headers, product_figures
SELECT table_name, n_rows, control_sum::DECIMAL(20, 2) AS control_sum
FROM (
    SELECT 'products' AS table_name, count(*) AS n_rows, sum(mean_price) AS control_sum FROM product_figures
    UNION ALL SELECT 'invoices', count(*), sum(rating::DECIMAL(4, 2)) FROM invoice_headers
    UNION ALL SELECT 'invoice_items', count(*), sum(stored_total) FROM sales
    UNION ALL SELECT 'cities', count(DISTINCT city), NULL FROM sales
    UNION ALL SELECT 'customer_types', count(DISTINCT customer_type), NULL FROM sales
    UNION ALL SELECT 'genders', count(DISTINCT gender), NULL FROM sales
    UNION ALL SELECT 'product_lines', count(DISTINCT product_line), NULL FROM sales
    UNION ALL SELECT 'payment_methods', count(DISTINCT payment), NULL FROM sales
    UNION ALL SELECT 'customers', count(DISTINCT customer), NULL FROM sales
    UNION ALL SELECT 'branches', count(DISTINCT branch), NULL FROM sales
)
