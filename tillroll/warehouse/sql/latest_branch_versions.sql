-- uses: current_branches
SELECT * FROM current_branches
