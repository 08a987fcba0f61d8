-- uses: sales
-- The last written line of each invoice and date.
SELECT invoice_id,
    ('0x' || md5(branch)[:15])::BIGINT::VARCHAR AS branch_id,
    ('0x' || md5(customer)[:15])::BIGINT AS customer_id,
    day AS date,
    sale_time AS time,
    ('0x' || md5(payment)[:15])::BIGINT::VARCHAR AS payment_method_id,
    stored_rating AS rating
FROM sales
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id, day ORDER BY src_seq DESC) = 1
