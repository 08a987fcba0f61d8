-- uses: current_branches, branch_cities
SELECT coalesce(branch_id, md5(branch)) AS branch_id, city_name AS old_city, latest_city AS new_city,
    CASE WHEN write_seq IS NULL THEN 'added'
        WHEN branch IS NULL THEN 'removed'
        WHEN city_name IS DISTINCT FROM latest_city THEN 'moved'
        ELSE 'same' END AS outcome
FROM current_branches FULL JOIN branch_cities ON current_branches.branch_id = md5(branch)
