-- uses: csv_records, csv_headers
-- One row per well-formed data line and header name, with what the cell is as an integer, a number and a date.
SELECT *,
    CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT) END AS as_integer,
    CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS as_number,
    CASE WHEN regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND cell[-4:] != '0000'
        THEN try_strptime(cell, '%m/%d/%Y')::DATE END AS as_date
FROM (
    SELECT file_id, line_no, column_no, names[column_no] AS column_name,
        list_position(names, names[column_no]) = column_no AS is_first_of_name,
        CASE WHEN cells[column_no] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN cells[column_no] END AS cell
    FROM (
        SELECT file_id, line_no, names, cells, generate_subscripts(names, 1) AS column_no
        FROM csv_records JOIN csv_headers USING (file_id)
        WHERE NOT is_header AND len(cells) <= len(names)
    )
)
