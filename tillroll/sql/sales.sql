-- The raw rows with their typed date, time features, customer name, id and amounts as stored.
SELECT *,
    month(day)::INT AS month,
    (isodow(day) - 1)::INT AS day_of_week,
    CASE WHEN regexp_full_match(sale_time, '[0-9]{1,2}:[0-9]{1,2}')
            AND try_cast(split_part(sale_time, ':', 1) AS INT) < 24
            AND try_cast(split_part(sale_time, ':', 2) AS INT) < 60
        THEN try_cast(split_part(sale_time, ':', 1) AS INT) END AS hour,
    customer_type || gender AS customer,
    row_number() OVER (ORDER BY invoice_id NULLS LAST, sale_date NULLS LAST, src_seq) AS sale_id,
    try_cast(trunc(try_cast(unit_price AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_price,
    try_cast(trunc(try_cast(tax_5percent AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_tax,
    try_cast(trunc(try_cast(total AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_total,
    try_cast(trunc(try_cast(cogs AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_cogs,
    try_cast(trunc(try_cast(gross_margin_percent AS DECIMAL(28, 8)), 2) AS DECIMAL(5, 2)) AS stored_margin,
    try_cast(trunc(try_cast(gross_income AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS stored_income,
    try_cast(trunc(try_cast(rating AS DECIMAL(28, 8)), 1) AS DECIMAL(3, 1)) AS stored_rating
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date >= '0001'
            THEN try_cast(sale_date AS DATE) END AS day
    FROM raw_sales
)
