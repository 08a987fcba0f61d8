-- Each branch with the city on its last written row.
SELECT branch, arg_max_null(city, src_seq) AS latest_city FROM raw_sales WHERE branch IS NOT NULL GROUP BY ALL
