-- uses: current_invoices, invoice_headers
SELECT * EXCLUDE (in_batch),
    CASE WHEN NOT in_batch THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT * EXCLUDE (write_seq), false AS in_batch FROM current_invoices
    UNION ALL SELECT *, true FROM invoice_headers
)
WINDOW same_key AS (PARTITION BY invoice_id, invoice_date)
QUALIFY in_batch = max(in_batch) OVER same_key
