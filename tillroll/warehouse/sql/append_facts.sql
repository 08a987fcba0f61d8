-- uses: facts
SELECT * EXCLUDE (loaded_at), false AS is_new FROM stored_facts
UNION ALL
SELECT * REPLACE (sale_id + (SELECT coalesce(max(sale_id), 0) FROM stored_facts) AS sale_id), true FROM facts
