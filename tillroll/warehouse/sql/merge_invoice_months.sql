-- uses: invoice_headers, delivered
SELECT *, bool_or(outcome != 'kept') OVER (PARTITION BY invoice_month) AS month_touched
FROM (
    SELECT * EXCLUDE (in_batch), coalesce(date::VARCHAR, 'undated')[:7] AS invoice_month,
        CASE WHEN NOT in_batch THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (
        SELECT *, false AS in_batch FROM invoice_headers
        UNION ALL
        SELECT invoice_id, ('0x' || md5(branch)[:15])::BIGINT::VARCHAR,
            ('0x' || md5(customer_type || gender)[:15])::BIGINT, day, sale_time,
            ('0x' || md5(payment)[:15])::BIGINT::VARCHAR,
            try_cast(trunc(try_cast(rating AS DECIMAL(28, 8)), 1) AS DECIMAL(3, 1)), true
        FROM delivered
        WHERE invoice_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_id, day ORDER BY file_id DESC, line_no DESC) = 1
    )
    WINDOW same_key AS (PARTITION BY invoice_id, date)
    QUALIFY in_batch = max(in_batch) OVER same_key
)
