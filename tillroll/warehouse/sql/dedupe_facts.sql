SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) AS n_copies FROM stored_facts GROUP BY ALL
