-- The highest version of each stored branch.
SELECT * FROM stored_branches
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY _version DESC, write_seq DESC) = 1
