SELECT * EXCLUDE (loaded_at) FROM raw_sales ORDER BY src_seq LIMIT 5
