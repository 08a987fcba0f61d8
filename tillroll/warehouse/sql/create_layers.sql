SELECT *, if(table_name = 'raw_sales', (SELECT count(*) FROM raw_sales), 0) AS n_rows
FROM (VALUES
    ('raw_sales', 'normalised', 19), ('cities', 'normalised', 2), ('customer_types', 'normalised', 2),
    ('genders', 'normalised', 2), ('product_lines', 'normalised', 2), ('payment_methods', 'normalised', 2),
    ('customers', 'normalised', 3), ('branches', 'normalised', 3), ('products', 'normalised', 3),
    ('invoices', 'normalised', 7), ('invoice_items', 'normalised', 9), ('dim_cities', 'star', 4),
    ('dim_branches', 'star', 6), ('dim_customers', 'star', 4), ('dim_products', 'star', 4),
    ('dim_payment_methods', 'star', 3), ('dim_time', 'star', 9), ('fact_sales', 'star', 16)
) AS created (table_name, layer, n_columns)
