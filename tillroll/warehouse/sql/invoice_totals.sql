-- uses: sales
SELECT invoice_id, count(*) AS n_items, count(DISTINCT product_line) AS n_products, count(DISTINCT day) AS n_dates,
    sum(quantity)::BIGINT AS quantity,
    coalesce(sum(stored_tax), 0)::DECIMAL(20, 2) AS tax_amount,
    coalesce(sum(stored_total), 0)::DECIMAL(20, 2) AS total_amount
FROM sales
WHERE invoice_id IS NOT NULL
GROUP BY ALL
