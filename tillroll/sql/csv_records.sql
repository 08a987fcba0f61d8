-- Each file's header and non-empty data lines, with their unquoted cells; null if the quoting is broken.
SELECT file_id, line_no, is_header,
    CASE WHEN text != '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE left(cell, -1) END
        FOR cell IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS cells
FROM (
    SELECT *, CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS text
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM sales_csv_lines)
)
WHERE is_header OR text != ''
