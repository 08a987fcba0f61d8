-- uses: facts
WITH links AS (
    SELECT * FROM (
        SELECT true AS is_child, branch_id, customer_id, product_id, payment_id, date_id::VARCHAR AS date_id
        FROM stored_facts
        UNION ALL SELECT false, branch_id, customer_id, product_id, payment_id, date_id::VARCHAR FROM facts
    ) UNPIVOT (key_value FOR key_column IN (branch_id, customer_id, product_id, payment_id, date_id))
    UNION ALL SELECT true, 'city_id', city_id FROM stored_branches WHERE city_id IS NOT NULL
    UNION ALL SELECT false, 'city_id', md5(city) FROM raw_sales
)
SELECT key_column, key_value, count(*) AS n_rows FROM links GROUP BY key_column, key_value HAVING bool_and(is_child)
