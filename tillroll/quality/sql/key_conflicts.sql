SELECT kind, key_value, count(DISTINCT variant) AS n_variants, count(*) AS n_rows
FROM (
    SELECT 'branch_city' AS kind, branch AS key_value, city AS variant FROM raw_sales
    UNION ALL SELECT 'customer_key', customer_type || gender, customer_type FROM raw_sales
    UNION ALL SELECT 'invoice_date', invoice_id, sale_date FROM raw_sales
    UNION ALL SELECT 'invoice_header', invoice_id,
        json_array(branch, customer_type, gender, sale_time, payment, if(rating = 0, 0, rating))::VARCHAR FROM raw_sales
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_variants > 1
