-- Each customer name with the type and gender on its last written row.
SELECT customer_type || gender AS customer,
    arg_max(customer_type, src_seq) AS latest_type,
    arg_max(gender, src_seq) AS latest_gender
FROM raw_sales
WHERE customer_type IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
