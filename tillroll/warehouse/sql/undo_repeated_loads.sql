-- uses: sales
SELECT sale_id, invoice_id, day AS date_id, quantity::BIGINT AS quantity, stored_total AS total_amount,
    if(invoice_id IS NULL, NULL, first(stored_rating) OVER (PARTITION BY invoice_id, day ORDER BY src_seq DESC))
        AS invoice_rating
FROM (
    SELECT *
    FROM (
        SELECT *, loaded_at = min(loaded_at) OVER (
            PARTITION BY invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
                tax_5percent, total, sale_date, sale_time, payment, cogs, gross_margin_percent, gross_income, rating
        ) AS is_new
        FROM sales
    )
    QUALIFY bool_or(is_new) OVER (PARTITION BY loaded_at)
)
