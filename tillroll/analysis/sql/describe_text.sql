-- The row of nulls keeps every column in the result when the table is empty.
SELECT column_name, sum(n)::BIGINT AS n_values, count(text) AS n_unique,
    first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT column_name, text, count(text) AS n
    FROM (SELECT * FROM raw_sales UNION ALL BY NAME SELECT NULL AS src_seq) UNPIVOT INCLUDE NULLS (
        text FOR column_name IN
            (invoice_id, branch, city, customer_type, gender, product_line, sale_date, sale_time, payment)
    )
    GROUP BY column_name, text
)
GROUP BY column_name
