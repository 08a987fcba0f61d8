-- uses: sound_files
-- The typed data lines of the sound files.
SELECT file_id, line_no,
    max(cell) FILTER (column_name = 'Invoice ID') AS invoice_id,
    max(cell) FILTER (column_name = 'Branch') AS branch,
    max(cell) FILTER (column_name = 'City') AS city,
    max(cell) FILTER (column_name = 'Customer type') AS customer_type,
    max(cell) FILTER (column_name = 'Gender') AS gender,
    max(cell) FILTER (column_name = 'Product line') AS product_line,
    max(as_number) FILTER (column_name = 'Unit price') AS unit_price,
    (max(as_integer) FILTER (column_name = 'Quantity'))::INT AS quantity,
    max(as_number) FILTER (column_name = 'Tax 5%') AS tax_5percent,
    max(as_number) FILTER (column_name = 'Total') AS total,
    max(as_date) FILTER (column_name = 'Date') AS day,
    max(cell) FILTER (column_name = 'Time') AS sale_time,
    max(cell) FILTER (column_name = 'Payment') AS payment,
    max(as_number) FILTER (column_name = 'cogs') AS cogs,
    max(as_number) FILTER (column_name = 'gross margin percentage') AS gross_margin_percent,
    max(as_number) FILTER (column_name = 'gross income') AS gross_income,
    max(as_number) FILTER (column_name = 'Rating') AS rating,
    try_cast(trunc(try_cast(total AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_total
FROM csv_cells SEMI JOIN sound_files USING (file_id)
WHERE is_first_of_name
GROUP BY file_id, line_no
