-- uses: csv_faults
SELECT * FROM csv_faults
