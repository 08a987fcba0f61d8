-- uses: csv_cells
-- The malformed lines and faulty cells of all files.
SELECT *
FROM (
    SELECT file_id, line_no, '*' AS column_name, 'malformed' AS reason, NULL AS cell
    FROM csv_records JOIN csv_headers USING (file_id)
    WHERE NOT is_header AND (cells IS NULL OR len(cells) > len(names))
    UNION ALL
    SELECT file_id, line_no, column_name,
        CASE WHEN cell IS NULL THEN CASE WHEN column_name = 'Quantity' THEN 'missing' END
            WHEN column_name = 'Quantity' AND try_cast(as_integer AS INT) IS NULL THEN 'not_integer'
            WHEN column_name = 'Date' AND as_date IS NULL THEN 'not_date'
            WHEN as_number IS NULL AND column_name IN
                ('Unit price', 'Tax 5%', 'Total', 'cogs', 'gross margin percentage', 'gross income', 'Rating')
                THEN 'not_number' END,
        cell
    FROM csv_cells
    WHERE is_first_of_name
)
WHERE reason IS NOT NULL
