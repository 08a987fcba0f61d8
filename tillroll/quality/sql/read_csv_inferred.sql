-- uses: csv_cells
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'text'
        WHEN count(as_integer) = count(cell) THEN 'integer'
        WHEN count(as_number) = count(cell) THEN 'number'
        ELSE 'text' END AS inferred_type,
    count(cell) AS non_null
FROM (SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM csv_headers)
LEFT JOIN csv_cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name
