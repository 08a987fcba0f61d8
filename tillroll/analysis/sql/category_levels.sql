SELECT column_name, category, count(*) AS n_rows
FROM raw_sales UNPIVOT (category FOR column_name IN (branch, city, customer_type, gender, product_line, payment))
GROUP BY ALL
