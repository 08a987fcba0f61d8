-- uses: line_faults
WITH repeats AS (
    SELECT file_id, line_no FROM sales_csv_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
        AND line_text != '' AND line_text = arg_min(line_text, line_no) OVER (PARTITION BY file_id)
), reasons AS (
    SELECT file_id, 'missing_column: ' || unnest([name FOR name IN required IF NOT list_contains(names, name)]) AS text
    FROM csv_headers
    UNION SELECT file_id, 'repeated_header: *' FROM repeats
    UNION SELECT file_id, reason || ': ' || column_name FROM line_faults ANTI JOIN repeats USING (file_id, line_no)
)
SELECT file_id, texts IS NULL AS is_sound, coalesce(texts, '') AS reasons, if(is_sound, n_lines, 0) AS n_rows
FROM (SELECT file_id, count(*) - 1 AS n_lines FROM csv_records GROUP BY ALL)
LEFT JOIN (SELECT file_id, string_agg(text, '|' ORDER BY text) AS texts FROM reasons GROUP BY ALL) USING (file_id)
