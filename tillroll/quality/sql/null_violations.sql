SELECT table_name, column_name, n_rows - filled AS n_nulls, n_rows
FROM (
    SELECT 'stored_facts' AS table_name, count(*) AS n_rows,
        count(COLUMNS(['invoice_id', 'quantity', 'unit_price', 'tax_amount', 'total_amount', 'cogs']))
    FROM stored_facts
    UNION ALL BY NAME
    SELECT 'stored_branches' AS table_name, count(*) AS n_rows, count(COLUMNS(['branch_name', 'city_name']))
    FROM stored_branches
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
