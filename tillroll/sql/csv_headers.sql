-- uses: csv_records
-- Each file's column names, beside the required ones.
SELECT file_id, coalesce(cells, []) AS names,
    ['Invoice ID', 'Branch', 'City', 'Customer type', 'Gender', 'Product line', 'Unit price', 'Quantity', 'Tax 5%',
        'Total', 'Date', 'Time', 'Payment', 'cogs', 'gross margin percentage', 'gross income', 'Rating'] AS required
FROM csv_records
WHERE is_header
