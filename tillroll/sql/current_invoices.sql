-- The last write of each stored invoice and date.
SELECT * FROM stored_invoices
QUALIFY row_number() OVER (PARTITION BY invoice_id, invoice_date ORDER BY write_seq DESC) = 1
