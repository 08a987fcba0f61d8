SELECT DISTINCT table_name, ('0x' || md5(lookup_name)[:15])::BIGINT::VARCHAR AS lookup_id, lookup_name
FROM raw_sales UNPIVOT (
    lookup_name FOR table_name IN (city AS cities, customer_type AS customer_types, gender AS genders,
        product_line AS product_lines, payment AS payment_methods)
)
