SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'stored_facts' AS table_name, sale_id::VARCHAR AS key_value FROM stored_facts
    UNION ALL SELECT 'stored_invoices', invoice_id FROM stored_invoices
    UNION ALL SELECT 'stored_branches', branch_id FROM stored_branches
)
GROUP BY table_name, key_value
HAVING n_rows > 1 OR key_value IS NULL
