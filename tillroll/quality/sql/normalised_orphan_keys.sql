-- uses: current_invoices
WITH parents AS (
    SELECT key_column, ('0x' || md5(name)[:15])::BIGINT::VARCHAR AS key_value
    FROM (
        SELECT branch AS branch_id, customer_type || gender AS customer_id, payment AS payment_method_id FROM raw_sales
    )
    UNPIVOT (name FOR key_column IN (branch_id, customer_id, payment_method_id))
), links AS (
    SELECT invoice_id, invoice_date, key_column, key_value
    FROM (SELECT * REPLACE (customer_id::VARCHAR AS customer_id) FROM current_invoices)
    UNPIVOT (key_value FOR key_column IN (branch_id, customer_id, payment_method_id))
)
SELECT * FROM links ANTI JOIN parents USING (key_column, key_value)
