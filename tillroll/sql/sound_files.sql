-- uses: csv_faults
-- The files that have all required columns and no fault.
SELECT file_id FROM csv_headers ANTI JOIN csv_faults USING (file_id) WHERE list_has_all(names, required)
