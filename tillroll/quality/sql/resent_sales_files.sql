-- uses: delivered
SELECT file_id, min(origin) AS first_file_id, count(DISTINCT origin) AS n_earlier_files, count(*) AS n_rows
FROM (
    SELECT file_id, min(file_id) OVER (
        PARTITION BY invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5percent,
            total, day, sale_time, payment, cogs, gross_margin_percent, gross_income, rating
    ) AS origin
    FROM delivered
)
GROUP BY file_id
HAVING max(origin) < file_id
