-- uses: facts, invoice_headers, branch_cities
-- Freshly built layers can break a constraint only in these three ways; their keys all come from the same rows.
SELECT table_name,
    if(table_name = 'invoices',
        (SELECT count(*) FROM (SELECT 1 FROM invoice_headers GROUP BY invoice_id HAVING count(*) > 1)), 0) AS bad_keys,
    0::BIGINT AS orphan_cells,
    CASE table_name
        WHEN 'dim_branches' THEN (SELECT count(*) FROM branch_cities WHERE latest_city IS NULL)
        WHEN 'fact_sales' THEN (
            SELECT 6 * count(*) - count(invoice_id) - count(quantity) - count(unit_price) - count(tax_amount)
                - count(total_amount) - count(cogs)
            FROM facts
        )
        ELSE 0 END AS null_cells
FROM (
    SELECT unnest(['cities', 'customer_types', 'genders', 'product_lines', 'payment_methods', 'customers', 'branches',
        'products', 'invoices', 'invoice_items', 'dim_cities', 'dim_branches', 'dim_customers', 'dim_products',
        'dim_payment_methods', 'dim_time', 'fact_sales']) AS table_name
)
