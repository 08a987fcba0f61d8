-- uses: csv_headers
SELECT file_id, list_has_all(names, required) AS header_ok,
    coalesce(array_to_string([name FOR name IN required IF NOT list_contains(names, name)], '|'), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(required, name)], '|'), '')
        AS extra_columns,
    data_lines
FROM csv_headers JOIN (SELECT file_id, count(*) - 1 AS data_lines FROM csv_records GROUP BY ALL) USING (file_id)
