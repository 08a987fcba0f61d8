-- uses: sales
SELECT loaded_at, count(*) AS n_rows, count(*) FILTER (loaded_at > first_loaded_at) AS repeated_rows,
    min(day) AS first_date, max(day) AS last_date,
    (make_timestamp(epoch_us(loaded_at))::DATE - min(day))::INT AS max_delay_days
FROM (
    SELECT loaded_at, day, min(loaded_at) OVER (
        PARTITION BY invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5percent,
            total, sale_date, sale_time, payment, cogs, gross_margin_percent, gross_income, rating
    ) AS first_loaded_at
    FROM sales
)
GROUP BY loaded_at
