-- uses: current_invoices
SELECT * FROM current_invoices
