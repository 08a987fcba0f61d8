-- uses: product_figures
SELECT price_segment, payment AS payment_type, (isodow(day) > 5)::TINYINT AS is_weekend,
    count(DISTINCT invoice_id) AS transactions, sum(quantity)::BIGINT AS quantity,
    coalesce(sum(stored_total), 0)::DECIMAL(20, 2) AS total_amount
FROM sales JOIN product_figures USING (product_line)
WHERE payment IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
