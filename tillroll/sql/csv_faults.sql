-- uses: line_faults
-- The faults of the files that have all required columns.
SELECT line_faults.* FROM line_faults JOIN csv_headers USING (file_id) WHERE list_has_all(names, required)
